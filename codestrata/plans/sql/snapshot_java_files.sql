-- The Java files of all snapshots, where the fuller export wins.
SELECT project_name, version, path, content, md5(content) AS text_id
FROM (
    FROM full_sources
    UNION ALL BY NAME
    FROM source_files ANTI JOIN full_sources USING (project_name, version, path)
)
WHERE path ILIKE '%.java'
