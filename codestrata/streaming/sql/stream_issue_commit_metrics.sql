SELECT * FROM issue_commit_metrics
