WITH touched AS (
    SELECT project_name, issue_key, old_path, version, regexp_extract(min(new_path), '(?s)^(.*)/', 1) AS package
    FROM timed_links
    JOIN commit_interval_versions USING (project_name, commit_hash)
    JOIN load_commit_changes USING (project_name, commit_hash)
    WHERE old_path IS NOT NULL AND new_path ILIKE '%.java'
    GROUP BY ALL
), facts AS (
    SELECT project_name, package, version, issue_key FROM touched
    UNION ALL BY NAME
    SELECT project_name, package, version, replace(lower(refactoring_type), ' ', '_') AS label
    FROM timed_links
    JOIN load_refactorings USING (project_name, commit_hash)
    JOIN commit_interval_versions USING (project_name, commit_hash)
    WHERE package IS NOT NULL
)
SELECT * EXCLUDE (labels), [
    CAST(len([l FOR l IN labels IF l = name]) AS DOUBLE)
    FOR name IN [
        'change_package', 'extract_and_move_method', 'extract_class', 'extract_interface', 'extract_method',
        'extract_subclass', 'extract_superclass', 'inline_method', 'move_and_inline_method', 'move_and_rename_class',
        'move_and_rename_method', 'move_class', 'move_method', 'move_source_folder', 'pull_up_method',
        'push_down_method', 'rename_method', 'rename_package'
    ]
] AS refactoring_counts
FROM (
    SELECT project_name, package, version, count(DISTINCT issue_key) AS n_issues, count(issue_key) AS n_touches,
        list(label) AS labels
    FROM facts
    GROUP BY ALL
)
