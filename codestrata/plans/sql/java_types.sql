-- Each class, interface and enum of each text, with its body and its supertypes.
WITH declared AS (
    SELECT b.*, k.pos AS kind_pos, k.token AS kind, n.token AS type_name,
        (row_number() OVER (PARTITION BY k.text_id ORDER BY k.pos))::INTEGER AS type_no
    FROM (FROM java_tokens WHERE token IN ('class', 'interface', 'enum') AND before <> '.') k
    JOIN java_tokens n ON n.text_id = k.text_id AND n.pos = k.pos + 1 AND n.is_word
    ASOF JOIN (FROM java_tokens WHERE token IN ('class', 'interface', 'enum', '{', '}', ';')) e
        ON e.text_id = n.text_id AND e.pos > n.pos
    JOIN java_blocks b ON b.text_id = e.text_id AND b.opens = e.pos
), headers AS (
    SELECT text_id, type_no, pos,
        sum((token = '<')::INTEGER - (token = '>')::INTEGER) OVER (PARTITION BY text_id, type_no ORDER BY pos) AS angles
    FROM declared JOIN java_tokens USING (text_id)
    WHERE pos > kind_pos + 1 AND pos < opens
), inherited AS (
    SELECT text_id, type_no, list(name ORDER BY pos) AS supertypes
    FROM headers JOIN java_names USING (text_id, pos)
    WHERE angles <= 0 AND before IN ('extends', 'implements', ',')
    GROUP BY ALL
)
SELECT * REPLACE (coalesce(supertypes, []) AS supertypes) FROM declared LEFT JOIN inherited USING (text_id, type_no)
