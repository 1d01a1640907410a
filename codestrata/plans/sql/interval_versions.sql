WITH RECURSIVE dated AS (
    SELECT project_name, commit_hash, author_date,
        CAST(timezone('UTC', author_date) - to_seconds(author_timezone) AS DATE) AS local_date,
        row_number() OVER (PARTITION BY project_name ORDER BY commit_seq, commit_hash) AS place
    FROM load_commits
), cuts AS (
    SELECT project_name, place, local_date, 1 AS version_seq FROM dated WHERE place = 1
    UNION ALL
    SELECT d.project_name, min(d.place), arg_min(d.local_date, d.place), c.version_seq + 1
    FROM cuts c
    JOIN dated d ON d.project_name = c.project_name AND d.place > c.place AND d.local_date > c.local_date + 60
    GROUP BY d.project_name, c.version_seq
)
SELECT project_name, CAST(version_seq AS VARCHAR) AS version, commit_hash, author_date,
    CAST(nullif(version_seq - 1, 0) AS VARCHAR) AS previous_version, version_seq
FROM cuts JOIN dated USING (project_name, place)
