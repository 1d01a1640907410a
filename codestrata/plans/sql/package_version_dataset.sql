SELECT project_name, package, version,
    CAST(coalesce(pkg_files, 0) AS DOUBLE) AS pkg_files,
    CAST(coalesce(pkg_loc, 0) AS DOUBLE) AS pkg_loc,
    CAST(coalesce(pkg_tokens, 0) AS DOUBLE) AS pkg_tokens,
    CAST(coalesce(pkg_cc, 0) AS DOUBLE) AS pkg_cc,
    CAST(coalesce(pkg_average_loc, 0) AS DOUBLE) AS pkg_average_loc,
    CAST(coalesce(pkg_average_cc, 0) AS DOUBLE) AS pkg_average_cc,
    CAST(coalesce(pkg_average_tokens, 0) AS DOUBLE) AS pkg_average_tokens,
    coalesce(refactoring_counts, repeat([CAST(0 AS DOUBLE)], 75)) AS refactoring_counts,
    coalesce(smell_counts, repeat([CAST(0 AS DOUBLE)], 38)) AS smell_counts
FROM load_static_metrics
FULL JOIN package_refactorings USING (project_name, package, version)
FULL JOIN package_smells USING (project_name, package, version)
