WITH lines AS (
    SELECT project_name, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT project_name, string_split(replace(log, chr(13), ''), chr(10)) AS parts FROM tag_logs)
), tags AS (
    SELECT project_name, line_no, split_part(line, ',', 1) AS commit_hash,
        CASE WHEN regexp_full_match(split_part(line, ',', 2), '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d [+-]\d{4}')
            THEN try_strptime(split_part(line, ',', 2), '%Y-%m-%d %H:%M:%S %z') END AS author_date,
        regexp_extract(array_to_string(string_split(line, ',')[3:], ','), 'tag: ([^,]+)', 1) AS version
    FROM lines
), firsts AS (
    SELECT * FROM tags
    WHERE author_date IS NOT NULL AND version <> ''
    QUALIFY row_number() OVER (PARTITION BY project_name, version ORDER BY line_no) = 1
)
SELECT project_name, version, commit_hash, author_date,
    lag(version) OVER in_log AS previous_version,
    CAST(row_number() OVER in_log AS INTEGER) AS version_seq,
    replace(version, '/', '-') AS version_path
FROM firsts
WINDOW in_log AS (PARTITION BY project_name ORDER BY line_no)
