-- Each method of each text with its body, and with the innermost type around it. A member stands directly in that.
WITH names AS (
    FROM java_tokens
    WHERE is_word AND after = '(' AND before NOT IN ('new', '.')
        AND token NOT IN ('if', 'for', 'while', 'switch', 'catch', 'try', 'synchronized')
), declared AS (
    SELECT b.*, n.pos AS name_pos, n.token AS method_name, p.pos AS parameters_end,
        (row_number() OVER (PARTITION BY n.text_id ORDER BY n.pos))::INTEGER AS method_no
    FROM names n
    ASOF JOIN (FROM java_tokens WHERE token IN ('(', ')')) p ON p.text_id = n.text_id AND p.pos > n.pos + 1
    ASOF JOIN (FROM java_tokens WHERE NOT is_word AND token NOT IN ('.', ',')) e
        ON e.text_id = p.text_id AND e.pos > p.pos
    JOIN java_blocks b ON b.text_id = e.text_id AND b.opens = e.pos
    WHERE p.token = ')' AND p.after IN ('{', 'throws')
)
SELECT m.*, t.type_no, t.type_name, t.supertypes, coalesce(m.braces = t.braces + 1, false) AS is_member
FROM declared m
LEFT JOIN java_types t ON t.text_id = m.text_id AND m.name_pos BETWEEN t.opens AND t.closes
QUALIFY row_number() OVER (PARTITION BY m.text_id, m.method_no ORDER BY t.opens DESC) = 1
