WITH own AS (
    SELECT m.*, pos, token, line_no, pos > opens AND pos < closes AS in_body,
        sum((token = '<')::INTEGER - (token = '>')::INTEGER) OVER (PARTITION BY text_id, method_no ORDER BY pos) AS angles
    FROM java_methods m JOIN java_tokens USING (text_id)
    WHERE pos BETWEEN name_pos AND closes
), empty_catches AS (
    SELECT c.text_id, c.pos, true AS is_empty_catch
    FROM (FROM java_tokens WHERE token = 'catch' AND after = '(') c
    ASOF JOIN (FROM java_tokens WHERE token IN ('(', ')')) p ON p.text_id = c.text_id AND p.pos > c.pos + 1
    JOIN java_tokens o ON o.text_id = p.text_id AND o.pos = p.pos + 1
    WHERE o.before = ')' AND o.token = '{' AND o.after = '}'
), measured AS (
    SELECT text_id, method_no, method_name, type_no, type_name,
        count_if(pos < parameters_end AND (pos = name_pos + 2 OR token = ',' AND angles <= 0))::INTEGER AS n_parameters,
        count(DISTINCT line_no) AS nloc,
        1 + count(*) FILTER (in_body AND token IN ('if', 'for', 'while', 'case', 'catch', '&&', '||', '?')) AS ccn,
        count(*) FILTER (in_body AND is_empty_catch) AS n_empty_catches
    FROM own LEFT JOIN empty_catches USING (text_id, pos)
    GROUP BY ALL
)
SELECT project_name, version, path, measured.* EXCLUDE (text_id) FROM snapshot_java_files JOIN measured USING (text_id)
