-- The fields "f" of each record of the newest CSV extracts, with null for an empty field.
SELECT project_name, kind, file_name, [
    nullif(CASE WHEN v LIKE '"%' THEN replace(v[2:-2], '""', '"') ELSE v END, '')
    FOR v IN regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1)
] AS f
FROM (
    SELECT project_name, kind, file_name, unnest(regexp_extract_all(
        regexp_replace(replace(content, chr(0), ''), '\r\n?', chr(10), 'g'), '(?:"[^"]*"|[^"\n])+'
    )) AS record
    FROM latest_extracts JOIN staged_extracts USING (file_name)
    WHERE kind <> 'REFACTORING_MINER'
)
