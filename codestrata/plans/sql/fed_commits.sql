-- The last valid delivery of each commit in the feed, with its files.
WITH objects AS (
    SELECT feed_id, received_at, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j FROM commit_feed
), typed AS (
    SELECT feed_id, received_at, unnest(json_transform(j, '{
        "project_name": "VARCHAR", "commit_hash": "VARCHAR", "commit_message": "VARCHAR", "author": "VARCHAR",
        "author_date": "TIMESTAMPTZ", "author_timezone": "INTEGER", "committer": "VARCHAR",
        "committer_date": "TIMESTAMPTZ", "committer_timezone": "INTEGER", "in_main_branch": "BOOLEAN",
        "parents": ["VARCHAR"], "commit_seq": "BIGINT",
        "modified_files": [{
            "old_path": "VARCHAR", "new_path": "VARCHAR", "change_type": "VARCHAR", "diff": "VARCHAR",
            "n_loc": "BIGINT", "complexity": "BIGINT", "token_count": "BIGINT", "methods": ["VARCHAR"]
        }]
    }')), j ->> 'committer_date' AS committer_text
    FROM objects
    WHERE list_has_all(['VARCHAR', 'NULL'],
            json_type(j, ['project_name', 'commit_hash', 'commit_message', 'author', 'committer']))
        AND list_has_all(['BIGINT', 'UBIGINT', 'NULL'],
            json_type(j, ['commit_seq', 'author_timezone', 'committer_timezone']))
        AND list_has_all(['BOOLEAN', 'NULL'], json_type(j, ['in_main_branch']))
        AND list_has_all(['ARRAY', 'NULL'], json_type(j, ['parents', 'modified_files']))
)
SELECT * EXCLUDE (committer_text), count(*) OVER (PARTITION BY project_name, commit_hash) AS n_deliveries
FROM typed
WHERE project_name IS NOT NULL AND commit_hash IS NOT NULL AND commit_seq IS NOT NULL
    AND author_date IS NOT NULL AND (committer_date IS NULL) = (committer_text IS NULL)
QUALIFY row_number() OVER (PARTITION BY project_name, commit_hash ORDER BY received_at DESC, feed_id DESC) = 1
