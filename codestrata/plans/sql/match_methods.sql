-- A candidate that comes first for both its methods is taken, which rules out the other candidates of those methods.
WITH RECURSIVE sides AS (
    SELECT DISTINCT project_name, commit_hash, file_no, unnest([false, true]) AS is_new,
        md5(unnest([text_before, text_after])) AS text_id,
        regexp_replace(regexp_extract(unnest([old_path, new_path]), '[^/\\]*$'), '\.[^.]*$', '') AS stem
    FROM file_revisions
), own AS (
    SELECT *, count(*) FILTER (token IN (';', '{', '}')) OVER (PARTITION BY text_id, method_no ORDER BY pos) AS run
    FROM java_methods JOIN java_tokens USING (text_id)
    WHERE is_member AND pos > name_pos AND pos < closes
), statements AS (
    SELECT DISTINCT text_id, method_no, string_agg(token, chr(10) ORDER BY pos) AS statement
    FROM own
    WHERE pos > opens AND token NOT IN (';', '{', '}')
    GROUP BY text_id, method_no, run
    HAVING bool_or(is_word)
), outlines AS (
    SELECT text_id, method_no, method_name AS name, type_name, [split_part(s, '.', -1) FOR s IN supertypes] AS parents,
        list(token ORDER BY pos) FILTER (pos < parameters_end) AS parameters
    FROM own
    GROUP BY ALL
), methods AS (
    SELECT * REPLACE (coalesce(body, []) AS body), coalesce(type_name = stem, false) AS in_main_type
    FROM sides JOIN outlines USING (text_id)
    LEFT JOIN (SELECT text_id, method_no, list(hash(statement)) AS body FROM statements GROUP BY ALL)
        USING (text_id, method_no)
), compared AS (
    SELECT project_name, commit_hash, o.file_no AS old_file_no, o.method_no AS old_method_no,
        n.file_no AS new_file_no, n.method_no AS new_method_no, o.name AS old_name, n.name AS new_name,
        len(list_intersect(o.body, n.body)) / greatest(len(list_distinct(o.body || n.body)), 1) AS similarity,
        o.file_no = n.file_no AND (o.type_name = n.type_name OR o.in_main_type AND n.in_main_type) AS same_home,
        o.name = n.name OR o.name = o.type_name AND n.name = n.type_name AS same_name,
        CASE
            WHEN same_home THEN if(same_name, NULL, 'rename_method')
            WHEN NOT same_name THEN 'move_and_rename_method'
            WHEN list_contains(o.parents, n.type_name) THEN 'pull_up_method'
            WHEN list_contains(n.parents, o.type_name) THEN 'push_down_method'
            ELSE 'move_method'
        END AS refactoring_type,
        CASE WHEN NOT (same_home AND same_name) THEN 3 WHEN o.parameters <> n.parameters THEN 2 ELSE 1 END AS pass
    FROM methods o JOIN methods n USING (project_name, commit_hash)
    WHERE NOT o.is_new AND n.is_new AND (o.file_no = n.file_no OR list_has_any(o.body, n.body))
), steps AS (
    SELECT * EXCLUDE (same_home, same_name, pass),
        row_number() OVER (ORDER BY pass, similarity DESC, old_file_no, old_method_no, new_file_no, new_method_no) AS place,
        false AS taken
    FROM compared
    WHERE pass < 3 OR similarity > 0.5
    UNION ALL
    FROM (
        SELECT * REPLACE (
            place = min(place) OVER (PARTITION BY project_name, commit_hash, old_file_no, old_method_no)
            AND place = min(place) OVER (PARTITION BY project_name, commit_hash, new_file_no, new_method_no) AS taken
        )
        FROM steps
        WHERE NOT taken
    )
    QUALIFY taken OR NOT bool_or(taken) OVER (PARTITION BY project_name, commit_hash, old_file_no, old_method_no)
        AND NOT bool_or(taken) OVER (PARTITION BY project_name, commit_hash, new_file_no, new_method_no)
)
SELECT * EXCLUDE (place, taken) FROM steps WHERE taken
