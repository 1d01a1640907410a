-- The issues of the effort dataset with their classes. "v" lists times in order, and "n" is its last position.
WITH candidates AS (
    SELECT project_name, issue_key, time_spent
    FROM issue_times SEMI JOIN issue_refactorings USING (project_name, issue_key)
), kept AS (
    SELECT * FROM candidates
    WHERE time_spent < (
        SELECT v[19 * n // 20 + 1] + (v[(19 * n + 19) // 20 + 1] - v[19 * n // 20 + 1]) * (19 * n % 20) / 20
        FROM (SELECT list(time_spent ORDER BY time_spent) AS v, count(*) - 1 AS n FROM candidates)
    )
), thirds AS (
    SELECT [
        v[i * n // 3 + 1] + (v[(i * n + 2) // 3 + 1] - v[i * n // 3 + 1]) * (i * n % 3) / 3 FOR i IN range(4)
    ] AS edge
    FROM (SELECT list(time_spent ORDER BY time_spent) AS v, count(*) - 1 AS n FROM kept)
)
SELECT project_name, issue_key, time_spent,
    CASE WHEN list_unique(edge) < 4 THEN 'Medium' WHEN time_spent <= edge[2] THEN 'Low'
        WHEN time_spent <= edge[3] THEN 'Medium' ELSE 'High' END AS class_value
FROM (SELECT *, (SELECT edge FROM thirds) AS edge FROM kept)
