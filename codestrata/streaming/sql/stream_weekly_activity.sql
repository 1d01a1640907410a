SELECT project_name, CAST(date_trunc('week', timezone('UTC', author_date)) AS DATE) AS week_start,
    count(*) AS n_commits, count(*) FILTER (WHERE "merge") AS n_merges, count(DISTINCT author) AS n_authors
FROM load_commits
GROUP BY ALL
