WITH kinds (kind, table_name, width) AS (
    VALUES ('GIT_COMMITS', 'git_commits', 13), ('GIT_COMMIT_CHANGES', 'git_commits_changes', 12),
        ('GIT_COMMIT_VERSION', 'git_commit_release', 4), ('GIT_COMMIT_JIRA', 'git_commit_jira', 2),
        ('JIRA_ISSUES', 'jira_issues', 22), ('DESIGNITE_SMELLS', 'designite_smells', 5),
        ('STATIC_METRICS', 'static_metrics', 10)
), loaded AS (
    SELECT CASE WHEN kind IN ('GIT_COMMIT_JIRA', 'JIRA_ISSUES') THEN project_name ELSE f[1] END AS owner, kind
    FROM extract_records JOIN kinds USING (kind)
    WHERE len(f) = width
), reports AS (
    SELECT project_name, file_name, content, CASE WHEN json_valid(content) THEN content END AS report
    FROM latest_extracts JOIN staged_extracts USING (file_name)
    WHERE kind = 'REFACTORING_MINER'
)
SELECT project_name, table_name, file_name,
    (SELECT count(*) FROM loaded l WHERE l.owner = e.project_name AND l.kind = e.kind) AS n_loaded,
    (SELECT count(*) FROM extract_records r WHERE r.file_name = e.file_name AND len(f) <> width) AS n_rejected
FROM latest_extracts e JOIN kinds USING (kind)
UNION ALL
SELECT project_name, 'refactoring_miner', file_name,
    CAST(coalesce(list_sum([
        json_array_length(c, '$.refactorings') FOR c IN json_extract(report, '$.commits[*]')
        IF json_extract_string(c, '$.sha1') IS NOT NULL
    ]), 0) AS BIGINT),
    CAST(coalesce(content, '') <> '' AND json_type(report, '$.commits') IS DISTINCT FROM 'ARRAY' AS BIGINT)
FROM reports
