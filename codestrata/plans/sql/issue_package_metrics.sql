SELECT project_name, issue_key,
    CAST(coalesce(sum(pkg_files), 0) AS DOUBLE) AS pkg_files,
    CAST(coalesce(sum(pkg_loc), 0) AS DOUBLE) AS pkg_loc,
    CAST(coalesce(sum(pkg_tokens), 0) AS DOUBLE) AS pkg_tokens,
    CAST(coalesce(sum(pkg_cc), 0) AS DOUBLE) AS pkg_cc,
    CAST(coalesce(sum(pkg_average_loc), 0) AS DOUBLE) AS pkg_average_loc,
    CAST(coalesce(sum(pkg_average_cc), 0) AS DOUBLE) AS pkg_average_cc,
    CAST(coalesce(sum(pkg_average_tokens), 0) AS DOUBLE) AS pkg_average_tokens
FROM issue_packages LEFT JOIN load_static_metrics USING (project_name, package, version)
GROUP BY ALL
