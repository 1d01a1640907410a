SELECT c.project_name, c.commit_hash, c.author_date AS "date", arg_min(v.version, v.version_seq) AS version
FROM commits_with_date_reached c
JOIN interval_versions v
    ON v.project_name = c.project_name AND (c.reached IS NULL OR v.author_date >= c.reached)
GROUP BY ALL
