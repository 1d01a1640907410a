SELECT project_name, issue_key,
    [CAST(len([l FOR l IN labels IF l = name]) AS DOUBLE) FOR name IN names] AS smell_counts
FROM (
    SELECT project_name, issue_key, list(replace(lower(smell), ' ', '_')) AS labels,
        (SELECT smells FROM vocabularies) AS names
    FROM issue_packages LEFT JOIN load_smells USING (project_name, package, version)
    GROUP BY project_name, issue_key
)
