SELECT f.* EXCLUDE (n_files, feed_id, n_deliveries),
    CASE WHEN c.commit_hash IS NULL THEN 'inserted' ELSE 'updated' END AS status
FROM ingest_commit_feed f
LEFT JOIN load_commits c ON c.project_name = f.project_name AND c.commit_hash = f.commit_hash
UNION ALL
SELECT * EXCLUDE (author_local, committer_local), 'kept'
FROM load_commits ANTI JOIN ingest_commit_feed USING (project_name, commit_hash)
