-- Each distinct text of a snapshot's Java file or of a revision.
SELECT DISTINCT md5(text) AS text_id, text
FROM (
    SELECT content AS text FROM snapshot_java_files
    UNION ALL
    SELECT unnest([text_before, text_after]) FROM file_revisions
)
WHERE text IS NOT NULL
