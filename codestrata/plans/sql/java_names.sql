-- Each longest plain or dotted name, with the token before it.
WITH words AS (
    SELECT *, before = '.' AND lag(pos, 1, -9) OVER (PARTITION BY text_id ORDER BY pos) = pos - 2 AS continues
    FROM java_tokens
    WHERE is_word
)
SELECT text_id, min(pos) AS pos, arg_min(before, pos) AS before, arg_max(after, pos) AS after,
    list(token ORDER BY pos) AS words, string_agg(token, '.' ORDER BY pos) AS name
FROM (SELECT *, count_if(NOT continues) OVER (PARTITION BY text_id ORDER BY pos) AS name_no FROM words)
GROUP BY text_id, name_no
