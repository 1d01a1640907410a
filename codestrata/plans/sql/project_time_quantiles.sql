-- Each project's quantiles of time spent at every sixtieth: edge[1] is the minimum and edge[61] the maximum.
SELECT project_name, [
    v[i * (len(v) - 1) // 60 + 1]
    + (v[(i * (len(v) - 1) + 59) // 60 + 1] - v[i * (len(v) - 1) // 60 + 1]) * (i * (len(v) - 1) % 60) / 60
    FOR i IN range(61)
] AS edge
FROM (SELECT project_name, list(time_spent ORDER BY time_spent) AS v FROM issue_times GROUP BY ALL)
