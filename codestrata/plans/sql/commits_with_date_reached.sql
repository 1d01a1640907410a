-- Each commit with the latest author date among the commits before it.
SELECT project_name, commit_hash, author_date,
    max(author_date) OVER (
        PARTITION BY project_name ORDER BY commit_seq, commit_hash
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reached
FROM (SELECT DISTINCT project_name, commit_hash, commit_seq, author_date FROM commit_records)
