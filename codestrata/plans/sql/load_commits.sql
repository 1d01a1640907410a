SELECT DISTINCT project_name, commit_hash, commit_message, author, author_date, author_timezone,
    committer, committer_date, committer_timezone, in_main_branch, len(parents) > 1 AS "merge", parents,
    commit_seq,
    strftime(timezone('UTC', author_date) - to_seconds(author_timezone), '%m/%d/%Y %H:%M:%S')
        AS author_local,
    strftime(timezone('UTC', committer_date) - to_seconds(committer_timezone), '%m/%d/%Y %H:%M:%S')
        AS committer_local
FROM commit_records
