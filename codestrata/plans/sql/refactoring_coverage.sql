WITH analysed AS (
    SELECT project_name, commit_hash, sum(len(refactorings)) AS found FROM counted_report_entries GROUP BY ALL
), reports AS (
    SELECT project_name, count(*) FILTER (
        WHERE CASE WHEN json_valid(report) THEN json_type(report, '$.commits') END IS DISTINCT FROM 'ARRAY'
    ) AS n_invalid_reports
    FROM refactoring_reports GROUP BY ALL
)
SELECT project_name, count(found) AS n_commits, count(*) FILTER (WHERE found = 0) AS n_empty_commits,
    CAST(coalesce(sum(found), 0) AS BIGINT) AS n_refactorings, n_invalid_reports
FROM reports LEFT JOIN analysed USING (project_name)
GROUP BY ALL
