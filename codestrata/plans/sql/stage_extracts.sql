SELECT project_name, project_name || '_GIT_COMMIT_CHANGES_2024-06-01_12-00-00.csv' AS extract_name,
    count(*) AS n_records, CAST(sum(lines_added) AS BIGINT) AS lines_added,
    CAST(sum(lines_removed) AS BIGINT) AS lines_removed,
    CAST(coalesce(sum(length(replace(replace(diff, chr(0), ''), chr(13) || chr(10), chr(10)))), 0) AS BIGINT)
        AS diff_chars
FROM load_commit_changes
GROUP BY ALL
