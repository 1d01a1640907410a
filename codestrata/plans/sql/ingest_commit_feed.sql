SELECT project_name, commit_hash, commit_message, author, author_date, author_timezone, committer,
    committer_date, committer_timezone, in_main_branch, coalesce(len(parents) > 1, false) AS "merge", parents,
    commit_seq, CAST(coalesce(len(modified_files), 0) AS INTEGER) AS n_files, feed_id, n_deliveries
FROM fed_commits
