SELECT project_name, issue_key, old_path, version, time_spent,
    regexp_extract(min(new_path), '(?s)^(.*)/', 1) AS package
FROM timed_links
JOIN load_commit_versions USING (project_name, commit_hash)
JOIN load_commit_changes USING (project_name, commit_hash)
WHERE old_path IS NOT NULL AND new_path ILIKE '%.java'
GROUP BY ALL
