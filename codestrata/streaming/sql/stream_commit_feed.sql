SELECT * EXCLUDE (n_files, n_deliveries) FROM ingest_commit_feed
