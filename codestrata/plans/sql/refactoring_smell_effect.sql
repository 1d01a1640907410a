WITH cases AS (
    SELECT project_name, version, package, sum(n_after - n_before) AS change
    FROM smell_counts_before_and_after
    GROUP BY ALL
), applied AS (
    SELECT DISTINCT project_name, version, package, replace(lower(refactoring_type), ' ', '_') AS applied_type
    FROM load_refactorings JOIN load_commit_versions USING (project_name, commit_hash)
    WHERE refactoring_type IS NOT NULL
)
SELECT coalesce(applied_type, '(none)') AS refactoring_type, count(*) AS n_cases,
    count(*) FILTER (WHERE change < 0) AS n_improved, count(*) FILTER (WHERE change > 0) AS n_worsened,
    avg(change) AS mean_change
FROM cases LEFT JOIN applied USING (project_name, version, package)
GROUP BY ALL
