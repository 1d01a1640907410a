-- The findings per package and smell in each analysed version and in the one before it.
SELECT v.project_name, v.version, baseline_version, package, replace(lower(smell), ' ', '_') AS smell,
    count(*) FILTER (WHERE s.version = baseline_version) AS n_before,
    count(*) FILTER (WHERE s.version = v.version) AS n_after
FROM analysed_versions v
JOIN load_smells s ON s.project_name = v.project_name AND s.version IN (v.version, baseline_version)
WHERE baseline_version IS NOT NULL
GROUP BY ALL
