WITH lines AS MATERIALIZED (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1)::INTEGER AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), windows AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER in_text AS last_line,
           [content, lead(content, 1) OVER in_text, lead(content, 2) OVER in_text] AS contents
    FROM (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content FROM lines)
    WHERE content <> ''
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY number)
), repeats AS (
    SELECT * FROM windows
    WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first_line) > 1
), covered AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line))::INTEGER AS number FROM repeats
), spans AS (
    SELECT doc_id, {'first_line': min(number), 'last_line': max(number)} AS span, count(*) AS n_lines
    FROM (SELECT *, number - row_number() OVER (PARTITION BY doc_id ORDER BY number) AS run FROM covered)
    GROUP BY doc_id, run
), removed AS (
    SELECT doc_id, list(span ORDER BY span) AS spans, sum(n_lines) AS n_lines FROM spans GROUP BY doc_id
), remaining AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY number) AS rest
    FROM lines ANTI JOIN covered USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id,
       CASE WHEN text IS NOT NULL THEN coalesce(rest, '') END AS text,
       coalesce(spans, []) AS removed_spans,
       coalesce(n_lines, 0)::INTEGER AS n_removed_lines
FROM documents LEFT JOIN remaining USING (doc_id) LEFT JOIN removed USING (doc_id)
