SELECT f[1] AS project_name, f[2] AS commit_hash, f[3] AS old_path, f[4] AS new_path, f[5] AS change_type,
    f[6] AS diff, TRY_CAST(f[7] AS BIGINT) AS lines_added, TRY_CAST(f[8] AS BIGINT) AS lines_removed,
    TRY_CAST(f[9] AS BIGINT) AS n_loc, TRY_CAST(f[10] AS BIGINT) AS complexity,
    TRY_CAST(f[11] AS BIGINT) AS token_count, TRY_CAST(f[12] AS VARCHAR[]) AS methods
FROM extract_records
WHERE kind = 'GIT_COMMIT_CHANGES' AND len(f) = 12
