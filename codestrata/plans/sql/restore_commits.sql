SELECT f[1] AS project_name, f[2] AS commit_hash, f[3] AS commit_message, f[4] AS author,
    timezone('UTC', try_strptime(f[5], '%m/%d/%Y %H:%M:%S') + to_seconds(TRY_CAST(f[6] AS INTEGER)))
        AS author_date,
    TRY_CAST(f[6] AS INTEGER) AS author_timezone, f[7] AS committer,
    timezone('UTC', try_strptime(f[8], '%m/%d/%Y %H:%M:%S') + to_seconds(TRY_CAST(f[9] AS INTEGER)))
        AS committer_date,
    TRY_CAST(f[9] AS INTEGER) AS committer_timezone,
    CASE f[10] WHEN 'True' THEN true WHEN 'False' THEN false END AS in_main_branch,
    CASE f[11] WHEN 'True' THEN true WHEN 'False' THEN false END AS "merge",
    TRY_CAST(f[12] AS VARCHAR[]) AS parents, TRY_CAST(f[13] AS BIGINT) AS commit_seq
FROM extract_records
WHERE kind = 'GIT_COMMITS' AND len(f) = 13
