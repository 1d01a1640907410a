WITH spans AS (
    SELECT *, min(value) OVER (PARTITION BY feature) AS low, max(value) OVER (PARTITION BY feature) AS high
    FROM feature_values
), scaled AS (
    SELECT project_name, issue_key, class_value,
        list(CASE WHEN low = high THEN 0 ELSE (value - low) / (high - low) END ORDER BY place) AS v
    FROM spans
    GROUP BY ALL
)
SELECT project_name, issue_key, class_value,
    v[1] AS commits_loc_added, v[2] AS commits_loc_removed, v[3] AS commits_code_churn, v[4] AS n_commits,
    v[5] AS pkg_files, v[6] AS pkg_loc, v[7] AS pkg_tokens, v[8] AS pkg_cc, v[9] AS pkg_average_loc,
    v[10] AS pkg_average_cc, v[11] AS pkg_average_tokens,
    v[12:86] AS scaled_refactorings, v[87:] AS scaled_smells
FROM scaled
