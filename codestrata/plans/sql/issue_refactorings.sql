SELECT project_name, issue_key,
    [CAST(len([l FOR l IN labels IF l = name]) AS DOUBLE) FOR name IN names] AS refactoring_counts
FROM (
    SELECT project_name, issue_key, list(replace(lower(refactoring_type), ' ', '_')) AS labels,
        (SELECT refactorings FROM vocabularies) AS names
    FROM timed_links JOIN load_refactorings USING (project_name, commit_hash)
    GROUP BY project_name, issue_key
)
