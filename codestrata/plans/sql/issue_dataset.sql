SELECT project_name, issue_key, time_spent, class_value,
    CAST(coalesce(commits_loc_added, 0) AS DOUBLE) AS commits_loc_added,
    CAST(coalesce(commits_loc_removed, 0) AS DOUBLE) AS commits_loc_removed,
    CAST(coalesce(commits_code_churn, 0) AS DOUBLE) AS commits_code_churn,
    CAST(coalesce(n_commits, 0) AS DOUBLE) AS n_commits,
    CAST(coalesce(pkg_files, 0) AS DOUBLE) AS pkg_files,
    CAST(coalesce(pkg_loc, 0) AS DOUBLE) AS pkg_loc,
    CAST(coalesce(pkg_tokens, 0) AS DOUBLE) AS pkg_tokens,
    CAST(coalesce(pkg_cc, 0) AS DOUBLE) AS pkg_cc,
    CAST(coalesce(pkg_average_loc, 0) AS DOUBLE) AS pkg_average_loc,
    CAST(coalesce(pkg_average_cc, 0) AS DOUBLE) AS pkg_average_cc,
    CAST(coalesce(pkg_average_tokens, 0) AS DOUBLE) AS pkg_average_tokens,
    coalesce(refactoring_counts, repeat([CAST(0 AS DOUBLE)], 75)) AS refactoring_counts,
    coalesce(smell_counts, repeat([CAST(0 AS DOUBLE)], 38)) AS smell_counts
FROM effort_classes
LEFT JOIN issue_commit_metrics USING (project_name, issue_key)
LEFT JOIN issue_package_metrics USING (project_name, issue_key)
LEFT JOIN issue_refactorings USING (project_name, issue_key)
LEFT JOIN issue_smells USING (project_name, issue_key)
