WITH reports AS (
    SELECT DISTINCT project_name, version, source_root, file_name,
        [
            [
                CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
                FOR f IN regexp_extract_all(',' || r, ',("(?:[^"]|"")*"|[^,]*)', 1)
            ]
            FOR r IN regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+')
        ] AS records
    FROM smell_reports
    WHERE file_name IN ('ArchitectureSmells.csv', 'DesignSmells.csv', 'ImplementationSmells.csv')
), kept AS (
    SELECT project_name, version, source_root,
        list_filter(fields, lambda f, i: header[i] NOT IN ('Project Name', 'Type Name', 'Method Name')) AS used
    FROM (SELECT * EXCLUDE (records), records[1] AS header, unnest(records[2:]) AS fields FROM reports)
)
SELECT project_name, version,
    rtrim(replace(source_root, '\', '/'), '/') || '/' || replace(used[1], '.', '/') AS package,
    nullif(used[2], '') AS smell, nullif(used[3], '') AS cause
FROM kept
WHERE len(used) >= 3
