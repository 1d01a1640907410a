-- A candidate that comes first for both its files is taken, which rules out the other candidates of those files.
WITH RECURSIVE ends AS (
    SELECT DISTINCT project_name, commit_hash, file_no, unnest([false, true]) AS is_new, unnest(paths) AS path,
        unnest([text_before, text_after]) AS text
    FROM (SELECT *, [nullif(replace(p, '\', '/'), '') FOR p IN [old_path, new_path]] AS paths FROM file_revisions)
    WHERE paths[1] IS DISTINCT FROM paths[2]
), files AS (
    SELECT * EXCLUDE (text),
        list_distinct([nullif(trim(line, ' ' || chr(9) || chr(13)), '') FOR line IN string_split(text, chr(10))]) AS lines
    FROM ends
    WHERE path IS NOT NULL
), candidates AS (
    SELECT project_name, commit_hash, o.file_no AS old_file_no, o.path AS old_path, n.file_no AS new_file_no,
        n.path AS new_path, len(list_intersect(o.lines, n.lines)) / greatest(len(o.lines), len(n.lines), 1) AS similarity
    FROM files o JOIN files n USING (project_name, commit_hash)
    WHERE NOT o.is_new AND n.is_new AND similarity >= 0.5
), steps AS (
    SELECT *, row_number() OVER (ORDER BY similarity DESC, old_path, new_path, old_file_no, new_file_no) AS place,
        false AS taken
    FROM candidates
    UNION ALL
    FROM (
        SELECT * REPLACE (
            place = min(place) OVER (PARTITION BY project_name, commit_hash, old_file_no)
            AND place = min(place) OVER (PARTITION BY project_name, commit_hash, new_file_no) AS taken
        )
        FROM steps
        WHERE NOT taken
    )
    QUALIFY taken OR NOT bool_or(taken) OVER (PARTITION BY project_name, commit_hash, old_file_no)
        AND NOT bool_or(taken) OVER (PARTITION BY project_name, commit_hash, new_file_no)
)
SELECT project_name, commit_hash, old_file_no, old_path, new_file_no, new_path, similarity
FROM (SELECT project_name, commit_hash, file_no AS old_file_no, path AS old_path FROM files WHERE NOT is_new)
LEFT JOIN (FROM steps WHERE taken) USING (project_name, commit_hash, old_file_no, old_path)
