WITH present AS (
    SELECT DISTINCT project_name, package, replace(lower(smell), ' ', '_') AS smell, version, step, next_version
    FROM load_smells JOIN analysed_versions USING (project_name, version)
    WHERE smell IS NOT NULL
), runs AS (
    SELECT *, step - row_number() OVER (PARTITION BY project_name, package, smell ORDER BY step) AS run
    FROM present
)
SELECT project_name, package, smell, arg_min(version, step) AS first_version,
    arg_max(version, step) AS last_version, CAST(count(*) AS INTEGER) AS n_versions,
    arg_max_null(next_version, step) AS gone_in
FROM runs
GROUP BY project_name, package, smell, run
