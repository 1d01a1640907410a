WITH outermost AS (
    FROM java_methods m
    ANTI JOIN java_methods around ON around.text_id = m.text_id AND m.name_pos BETWEEN around.opens AND around.closes
), windows AS (
    SELECT text_id, method_no, method_name, pos - opens AS first_token, line_no AS first_line,
        max(line_no) OVER thirty AS last_line, md5(string_agg(token, chr(10)) OVER thirty) AS tokens
    FROM outermost JOIN java_tokens USING (text_id)
    WHERE pos > opens AND pos < closes
    WINDOW thirty AS (PARTITION BY text_id, method_no ORDER BY pos ROWS BETWEEN CURRENT ROW AND 29 FOLLOWING)
    QUALIFY count(*) OVER thirty = 30
), repeated AS (
    SELECT * EXCLUDE (content), count(*) OVER (PARTITION BY project_name, version, tokens) AS n_places
    FROM snapshot_java_files JOIN windows USING (text_id)
    QUALIFY n_places > 1
), marked AS (
    SELECT *, first_token > lag(first_token, 1, -99) OVER in_body + 30 AS starts_run
    FROM repeated
    WINDOW in_body AS (PARTITION BY project_name, version, path, method_no ORDER BY first_token)
), runs AS (
    SELECT *, count_if(starts_run) OVER (PARTITION BY project_name, version, path, method_no ORDER BY first_token) AS run
    FROM marked
)
SELECT project_name, version, path, method_no, min(first_token)::INTEGER AS first_token, method_name,
    (max(first_token) - min(first_token) + 30)::INTEGER AS n_tokens,
    min(first_line) AS first_line, max(last_line) AS last_line, max(n_places) AS n_places
FROM runs
GROUP BY project_name, version, path, method_no, method_name, run
