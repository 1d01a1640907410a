SELECT project_name, bin_start, count(*) AS n_issues,
    sum(count(*)) OVER (PARTITION BY project_name ORDER BY bin_start)
        / sum(count(*)) OVER (PARTITION BY project_name) AS cumulative_share
FROM (SELECT project_name, CAST(floor(time_spent / 600) AS BIGINT) * 600 AS bin_start FROM issue_times)
GROUP BY 1, 2
