SELECT c.project_name, c.commit_hash, c.author_date AS "date", arg_min(v.version, v.version_seq) AS version
FROM commit_records c
JOIN load_project_versions v ON v.project_name = c.project_name AND v.author_date >= c.author_date
GROUP BY ALL
