WITH scored AS (
    SELECT project_name, new_path AS path, count(DISTINCT commit_hash) AS n_commits,
        last(coalesce(complexity, 0) ORDER BY commit_seq, commit_hash, file_no) AS complexity
    FROM load_commit_changes JOIN load_commits USING (project_name, commit_hash)
    WHERE new_path ILIKE '%.java'
    GROUP BY ALL
)
SELECT project_name,
    CAST(row_number() OVER (PARTITION BY project_name ORDER BY n_commits * complexity DESC, path) AS INTEGER)
        AS hotspot_rank,
    path, n_commits, complexity, n_commits * complexity AS score
FROM scored
QUALIFY hotspot_rank <= 10
