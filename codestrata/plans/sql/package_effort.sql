WITH shares AS (
    SELECT *, time_spent / count(*) OVER (PARTITION BY project_name, issue_key) AS share FROM issue_packages
), spent AS (
    SELECT project_name, package, version, count(DISTINCT issue_key) AS n_issues, sum(share) AS time_spent
    FROM shares GROUP BY ALL
), found AS (
    SELECT project_name, package, version, count(*) AS n FROM load_smells GROUP BY ALL
)
SELECT project_name, package, version, n_issues, time_spent, coalesce(n, 0) AS n_smells, pkg_loc,
    time_spent / nullif(pkg_loc, 0) AS seconds_per_line
FROM spent
LEFT JOIN found USING (project_name, package, version)
LEFT JOIN load_static_metrics USING (project_name, package, version)
