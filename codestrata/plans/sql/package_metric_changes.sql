WITH compared AS (
    SELECT v.project_name, v.version, v.previous_version, m.package
    FROM load_project_versions v
    JOIN load_static_metrics m ON m.project_name = v.project_name AND m.version IN (v.version, v.previous_version)
    QUALIFY count(DISTINCT m.version) OVER (PARTITION BY v.project_name, v.version) = 2
)
SELECT DISTINCT c.project_name, c.package, c.version, c.previous_version,
    CASE WHEN b.package IS NULL THEN 'added' WHEN a.package IS NULL THEN 'removed' ELSE 'kept' END AS status,
    coalesce(a.pkg_files, 0) - coalesce(b.pkg_files, 0) AS files_change,
    coalesce(a.pkg_loc, 0) - coalesce(b.pkg_loc, 0) AS loc_change,
    coalesce(a.pkg_cc, 0) - coalesce(b.pkg_cc, 0) AS cc_change
FROM compared c
LEFT JOIN load_static_metrics a ON (a.project_name, a.package, a.version) = (c.project_name, c.package, c.version)
LEFT JOIN load_static_metrics b
    ON (b.project_name, b.package, b.version) = (c.project_name, c.package, c.previous_version)
