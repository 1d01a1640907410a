SELECT project_name, f[1] AS issue_key,
    try_strptime(f[2], '%Y-%m-%d %H:%M:%S') AS creation_date,
    try_strptime(f[3], '%Y-%m-%d %H:%M:%S') AS resolution_date,
    try_strptime(f[4], '%Y-%m-%d %H:%M:%S') AS update_date,
    try_strptime(f[5], '%Y-%m-%d %H:%M:%S') AS due_date,
    f[6] AS resolution, f[7] AS "type", f[8] AS priority,
    TRY_CAST(f[9] AS VARCHAR[]) AS fix_versions, TRY_CAST(f[10] AS VARCHAR[]) AS versions,
    TRY_CAST(f[11] AS BIGINT) AS time_spent, TRY_CAST(f[12] AS BIGINT) AS aggregated_time_spent,
    TRY_CAST(f[13] AS BIGINT) AS time_estimate, TRY_CAST(f[14] AS BIGINT) AS aggregated_time_estimate,
    f[15] AS progress_percent, f[16] AS description, f[17] AS summary,
    TRY_CAST(f[18] AS BIGINT) AS watch_count, TRY_CAST(f[19] AS BIGINT) AS votes,
    f[20] AS creator_name, f[21] AS assignee, f[22] AS reporter
FROM extract_records
WHERE kind = 'JIRA_ISSUES' AND len(f) = 22
