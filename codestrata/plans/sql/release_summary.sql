WITH committed AS (
    SELECT project_name, version, count(*) AS n_commits, count(DISTINCT author) AS n_authors
    FROM load_commit_versions JOIN load_commits USING (project_name, commit_hash) GROUP BY ALL
), linked AS (
    SELECT project_name, version, count(DISTINCT issue_key) AS n_issues
    FROM load_commit_versions JOIN load_commit_issue_links USING (project_name, commit_hash) GROUP BY ALL
), changed AS (
    SELECT project_name, version, sum(lines_added) AS lines_added, sum(lines_removed) AS lines_removed
    FROM load_commit_versions JOIN load_commit_changes USING (project_name, commit_hash) GROUP BY ALL
), refactored AS (
    SELECT project_name, version, count(*) AS n_refactorings
    FROM load_commit_versions JOIN load_refactorings USING (project_name, commit_hash) GROUP BY ALL
)
SELECT project_name, version, version_seq, CAST(coalesce(COLUMNS('^(n|lines)_.*'), 0) AS BIGINT) AS "\0"
FROM load_project_versions
LEFT JOIN committed USING (project_name, version)
LEFT JOIN linked USING (project_name, version)
LEFT JOIN changed USING (project_name, version)
LEFT JOIN refactored USING (project_name, version)
