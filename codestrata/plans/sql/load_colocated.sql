WITH linked AS (
    SELECT project_name, commit_hash, count(*) AS n_issues FROM load_commit_issue_links GROUP BY ALL
), changed AS (
    SELECT project_name, commit_hash, sum(lines_added) AS lines_added, sum(lines_removed) AS lines_removed,
        count(*) AS n_changes
    FROM load_commit_changes GROUP BY ALL
), refactored AS (
    SELECT project_name, commit_hash, count(*) AS n_refactorings FROM load_refactorings GROUP BY ALL
)
SELECT project_name, commit_hash, commit_seq, version, CAST(coalesce(COLUMNS('^(n|lines)_.*'), 0) AS BIGINT) AS "\0"
FROM load_commits
LEFT JOIN load_commit_versions USING (project_name, commit_hash)
LEFT JOIN linked USING (project_name, commit_hash)
LEFT JOIN changed USING (project_name, commit_hash)
LEFT JOIN refactored USING (project_name, commit_hash)
