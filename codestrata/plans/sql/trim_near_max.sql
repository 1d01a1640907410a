SELECT project_name, issue_key, time_spent, largest - largest / 10 AS cutoff
FROM (SELECT *, max(time_spent) OVER (PARTITION BY project_name) AS largest FROM issue_times)
WHERE 10 * CAST(time_spent AS HUGEINT) < 9 * CAST(largest AS HUGEINT)
