WITH methods AS (
    SELECT text_id, type_no, count(*) AS n_methods FROM java_methods WHERE is_member GROUP BY ALL
), fields AS (
    SELECT t.text_id, type_no, count(*) AS n_public_fields
    FROM (FROM java_tokens WHERE token = 'public') p
    ASOF JOIN (FROM java_tokens WHERE token IN ('(', '{', '=', ';')) e ON e.text_id = p.text_id AND e.pos > p.pos
    JOIN java_types t ON t.text_id = p.text_id AND t.braces = p.braces AND p.pos BETWEEN opens AND closes
    WHERE e.token IN ('=', ';')
    GROUP BY ALL
)
SELECT project_name, version, path, type_no, coalesce(java_package, '') AS java_package, type_name, kind, supertypes,
    coalesce(n_methods, 0) AS n_methods, coalesce(n_public_fields, 0) AS n_public_fields
FROM snapshot_types LEFT JOIN methods USING (text_id, type_no) LEFT JOIN fields USING (text_id, type_no)
