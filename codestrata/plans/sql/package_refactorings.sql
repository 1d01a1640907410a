SELECT project_name, package, version,
    [CAST(len([l FOR l IN labels IF l = name]) AS DOUBLE) FOR name IN names] AS refactoring_counts
FROM (
    SELECT project_name, package, version, list(replace(lower(refactoring_type), ' ', '_')) AS labels,
        (SELECT refactorings FROM vocabularies) AS names
    FROM timed_links
    JOIN load_refactorings USING (project_name, commit_hash)
    JOIN load_commit_versions USING (project_name, commit_hash)
    WHERE package IS NOT NULL
    GROUP BY project_name, package, version
)
