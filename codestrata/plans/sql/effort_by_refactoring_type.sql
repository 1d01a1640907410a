SELECT refactoring_type, CAST(sum(n) AS BIGINT) AS n_refactorings, count(*) AS n_issues,
    avg(time_spent) AS mean_time, median(time_spent) AS median_time
FROM (
    SELECT replace(lower(refactoring_type), ' ', '_') AS refactoring_type, project_name, issue_key, time_spent,
        count(*) AS n
    FROM timed_links JOIN load_refactorings USING (project_name, commit_hash)
    WHERE time_spent <> 0 AND refactoring_type IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
