WITH RECURSIVE contained AS (
    SELECT project_name, commit_hash, version, version_seq FROM load_project_versions
    UNION
    SELECT project_name, unnest(parents), version, version_seq
    FROM contained JOIN load_commits USING (project_name, commit_hash)
)
SELECT project_name, commit_hash, arg_min(version, version_seq) AS version, min(version_seq) AS version_seq
FROM load_commits LEFT JOIN contained USING (project_name, commit_hash)
GROUP BY ALL
