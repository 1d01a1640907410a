WITH RECURSIVE tangled AS (
    SELECT DISTINCT project_name, a.issue_key, b.issue_key AS other
    FROM load_commit_issue_links a JOIN load_commit_issue_links b USING (project_name, commit_hash)
), reaches AS (
    SELECT * FROM tangled
    UNION
    SELECT r.project_name, r.issue_key, t.other
    FROM reaches r JOIN tangled t ON t.project_name = r.project_name AND t.issue_key = r.other
), members AS (
    SELECT project_name, issue_key, min(other) AS group_key, count(*) AS n_issues FROM reaches GROUP BY ALL
), committed AS (
    SELECT project_name, group_key, count(DISTINCT commit_hash) AS n_commits
    FROM members JOIN load_commit_issue_links USING (project_name, issue_key) GROUP BY ALL
)
SELECT project_name, issue_key, group_key, n_issues, n_commits,
    CAST(sum(coalesce(time_spent, 0)) OVER (PARTITION BY project_name, group_key) AS BIGINT) AS group_time
FROM members
JOIN committed USING (project_name, group_key)
LEFT JOIN issue_times USING (project_name, issue_key)
