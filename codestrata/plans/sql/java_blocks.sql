-- Each opening brace with the one that closes it. An unclosed block ends beyond all tokens.
SELECT o.text_id, o.pos AS opens, coalesce(c.pos, 1 << 30) AS closes, o.braces
FROM (FROM java_tokens WHERE token = '{') o
ASOF LEFT JOIN (FROM java_tokens WHERE token = '}') c
    ON c.text_id = o.text_id AND c.braces = o.braces - 1 AND c.pos > o.pos
