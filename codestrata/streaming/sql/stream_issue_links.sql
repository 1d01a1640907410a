SELECT * FROM load_commit_issue_links
