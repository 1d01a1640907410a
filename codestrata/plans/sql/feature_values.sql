-- The effort dataset with one row per issue and feature.
SELECT project_name, issue_key, time_spent, class_value, unnest(names) AS feature, unnest(
        [commits_loc_added, commits_loc_removed, commits_code_churn, n_commits, pkg_files, pkg_loc, pkg_tokens,
            pkg_cc, pkg_average_loc, pkg_average_cc, pkg_average_tokens] || refactoring_counts || smell_counts
    ) AS "value", generate_subscripts(names, 1) AS place
FROM (SELECT *, (SELECT features FROM vocabularies) AS names FROM issue_dataset)
