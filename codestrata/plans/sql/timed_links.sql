-- The links of issues whose time spent is known, with that time.
SELECT DISTINCT project_name, issue_key, commit_hash, time_spent
FROM load_commit_issue_links JOIN tracker_issues USING (project_name, issue_key)
WHERE time_spent IS NOT NULL
