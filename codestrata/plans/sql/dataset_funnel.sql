WITH stages AS (
    SELECT project_name, commit_hash AS member, 1 AS stage FROM commit_records
    UNION SELECT project_name, commit_hash, 2 FROM load_commit_issue_links
    UNION SELECT project_name, issue_key, 3 FROM tracker_issues
    UNION SELECT project_name, issue_key, 4 FROM issue_times
    UNION SELECT project_name, issue_key, 5 FROM timed_links WHERE time_spent <> 0
    UNION SELECT project_name, issue_key, 6 FROM issue_times JOIN issue_refactorings USING (project_name, issue_key)
    UNION SELECT project_name, issue_key, 7 FROM effort_classes
)
SELECT project_name,
    count(*) FILTER (WHERE stage = 1) AS n_commits, count(*) FILTER (WHERE stage = 2) AS n_linked_commits,
    count(*) FILTER (WHERE stage = 3) AS n_issues, count(*) FILTER (WHERE stage = 4) AS n_timed,
    count(*) FILTER (WHERE stage = 5) AS n_linked, count(*) FILTER (WHERE stage = 6) AS n_refactored,
    count(*) FILTER (WHERE stage = 7) AS n_kept
FROM stages
GROUP BY ALL
