WITH statements AS (
    SELECT *, count(*) FILTER (before IN (';', '{', '}')) OVER (PARTITION BY text_id ORDER BY pos) AS statement_no
    FROM java_tokens
), conditions AS (
    SELECT k.text_id, k.pos, coalesce(c.pos, 1 << 30) AS closes
    FROM (FROM java_tokens WHERE token IN ('if', 'while') AND after = '(') k
    ASOF LEFT JOIN (FROM java_tokens WHERE token = ')') c
        ON c.text_id = k.text_id AND c.parentheses = k.parentheses AND c.pos > k.pos
), switches AS (
    SELECT b.*, k.pos
    FROM (FROM java_tokens WHERE token = 'switch') k
    ASOF JOIN java_blocks b ON b.text_id = k.text_id AND b.opens > k.pos
), smelly AS (
    SELECT text_id, pos, 'magic_number' AS smell FROM java_tokens WHERE token GLOB '[0-9]*' AND token NOT IN ('0', '1')
    UNION ALL
    SELECT text_id, pos, 'long_identifier' FROM java_tokens WHERE is_word AND length(token) >= 30
    UNION ALL
    SELECT text_id, max(pos), 'long_statement' FROM statements
    GROUP BY text_id, statement_no
    HAVING arg_max(token, pos) = ';' AND sum(length(token)) - 1 > 120
    UNION ALL
    SELECT text_id, c.pos, 'complex_conditional' FROM conditions c JOIN java_tokens t USING (text_id)
    WHERE t.token IN ('&&', '||') AND t.pos BETWEEN c.pos AND c.closes
    GROUP BY ALL
    HAVING count(*) >= 3
    UNION ALL
    SELECT text_id, pos, 'missing_default' FROM switches s
    ANTI JOIN (FROM java_tokens WHERE token = 'default') d
        ON d.text_id = s.text_id AND d.braces = s.braces AND d.pos BETWEEN s.opens AND s.closes
), placed AS (
    SELECT text_id, pos, smell, line_no, arg_max(method_no, opens) AS method_no, arg_max(method_name, opens) AS method_name
    FROM smelly JOIN java_tokens USING (text_id, pos) JOIN java_methods USING (text_id)
    WHERE pos BETWEEN opens AND closes
    GROUP BY ALL
)
SELECT DISTINCT project_name, version, path, method_no, smell, line_no, method_name
FROM snapshot_java_files JOIN placed USING (text_id)
