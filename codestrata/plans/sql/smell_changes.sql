SELECT project_name, version, smell, baseline_version,
    CAST(sum(n_before) AS BIGINT) AS n_before, CAST(sum(n_after) AS BIGINT) AS n_after,
    CAST(sum(greatest(n_after - n_before, 0)) AS BIGINT) AS n_introduced,
    CAST(sum(greatest(n_before - n_after, 0)) AS BIGINT) AS n_removed
FROM smell_counts_before_and_after
WHERE smell IS NOT NULL
GROUP BY ALL
