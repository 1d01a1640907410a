WITH touches AS (
    SELECT *, count(*) OVER (PARTITION BY project_name, path) AS n, regexp_extract(path, '(?s)^(.*)/', 1) AS folder
    FROM (
        SELECT DISTINCT project_name, commit_hash, new_path AS path
        FROM load_commit_changes
        WHERE old_path IS NOT NULL AND new_path ILIKE '%.java'
    )
)
SELECT project_name, a.path AS path_a, b.path AS path_b, count(*) AS n_together, a.n AS n_a, b.n AS n_b,
    count(*) / (a.n + b.n - count(*)) AS coupling, a.folder <> b.folder AS cross_package
FROM touches a JOIN touches b USING (project_name, commit_hash)
WHERE a.path < b.path
GROUP BY project_name, a.path, b.path, a.n, b.n, a.folder, b.folder
HAVING count(*) >= 3
