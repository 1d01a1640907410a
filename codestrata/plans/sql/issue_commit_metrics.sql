SELECT project_name, issue_key, CAST(sum(lines_added) AS BIGINT) AS commits_loc_added,
    CAST(sum(lines_removed) AS BIGINT) AS commits_loc_removed,
    CAST(sum(lines_added - lines_removed) AS BIGINT) AS commits_code_churn, count(*) AS n_commits
FROM load_commit_issue_links
JOIN load_commit_versions USING (project_name, commit_hash)
JOIN load_commit_changes USING (project_name, commit_hash)
WHERE new_path ILIKE '%.java'
GROUP BY ALL
