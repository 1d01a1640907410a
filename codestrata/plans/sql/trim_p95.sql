SELECT project_name, issue_key, time_spent, edge[58] AS cutoff
FROM issue_times JOIN project_time_quantiles USING (project_name)
WHERE time_spent < cutoff
