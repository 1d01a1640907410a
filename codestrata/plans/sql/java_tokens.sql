-- One row per token of each text, with its neighbours and with the braces and parentheses that are open after it.
WITH pieces AS (
    SELECT text_id, unnest(found) AS token, generate_subscripts(found, 1) AS piece_no
    FROM (
        SELECT text_id, regexp_extract_all(
            text,
            '//[^\n]*|/\*(?s:.*?)(?:\*/|$)|"(?:[^"\\\n]|\\[^\n])*"|''(?:[^''\\\n]|\\[^\n])*'''
            || '|[\pL\pN_$]+|&&|\|\||\n|[^\s\v\x85\pZ]'
        ) AS found
        FROM java_texts
    )
), lined AS (
    SELECT *, 1 + sum(length(token) - length(replace(token, chr(10), ''))) OVER so_far AS line_no
    FROM pieces
    WINDOW so_far AS (PARTITION BY text_id ORDER BY piece_no)
)
SELECT text_id, row_number() OVER so_far AS pos, token, line_no::INTEGER AS line_no,
    regexp_matches(token, '^[\pL\pN_$]') AS is_word,
    lag(token, 1, '') OVER so_far AS before, lead(token, 1, '') OVER so_far AS after,
    sum((token = '{')::INTEGER - (token = '}')::INTEGER) OVER so_far AS braces,
    sum((token = '(')::INTEGER - (token = ')')::INTEGER) OVER so_far AS parentheses
FROM lined
WHERE token <> chr(10) AND token NOT LIKE '//%' AND token NOT LIKE '/*%'
WINDOW so_far AS (PARTITION BY text_id ORDER BY piece_no)
