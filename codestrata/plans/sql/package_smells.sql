SELECT project_name, version, package,
    [CAST(len([l FOR l IN labels IF l = name]) AS DOUBLE) FOR name IN names] AS smell_counts
FROM (
    SELECT project_name, version, package, list(replace(lower(smell), ' ', '_')) AS labels,
        (SELECT smells FROM vocabularies) AS names
    FROM load_smells
    GROUP BY project_name, version, package
)
