-- The versions that have smell reports, each with its neighbours among them.
SELECT project_name, version, row_number() OVER in_order AS step,
    lag(version) OVER in_order AS baseline_version, lead(version) OVER in_order AS next_version
FROM load_project_versions SEMI JOIN smell_reports USING (project_name, version)
WINDOW in_order AS (PARTITION BY project_name ORDER BY version_seq)
