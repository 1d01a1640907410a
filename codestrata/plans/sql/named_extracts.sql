-- The staged files that are named like extracts, with the parts of their names.
SELECT parts.project_name, parts.kind, file_name, try_strptime(parts.stamp, '%Y-%m-%d_%H-%M-%S') AS staged_at,
    content
FROM (
    SELECT *, regexp_extract(
        file_name,
        '(?s)^(.+)_(GIT_COMMITS|GIT_COMMIT_CHANGES|GIT_COMMIT_VERSION|GIT_COMMIT_JIRA|JIRA_ISSUES'
        || '|DESIGNITE_SMELLS|STATIC_METRICS|REFACTORING_MINER)_(\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d)\.(csv|json)$',
        ['project_name', 'kind', 'stamp', 'extension']
    ) AS parts
    FROM staged_extracts
)
WHERE staged_at IS NOT NULL AND (parts.kind = 'REFACTORING_MINER') = (parts.extension = 'json')
