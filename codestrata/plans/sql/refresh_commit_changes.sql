WITH listed AS (
    SELECT project_name, commit_hash, generate_subscripts(modified_files, 1) AS file_no,
        unnest(modified_files, max_depth := 2)
    FROM fed_commits
)
SELECT *, false AS from_feed
FROM load_commit_changes ANTI JOIN fed_commits USING (project_name, commit_hash)
UNION ALL
SELECT project_name, commit_hash, CAST(file_no AS INTEGER),
    nullif(replace(old_path, '\', '/'), ''), nullif(replace(new_path, '\', '/'), ''), change_type, diff,
    len([l FOR l IN lines IF l LIKE '+%' AND l NOT LIKE '+++%']),
    len([l FOR l IN lines IF l LIKE '-%' AND l NOT LIKE '---%']),
    n_loc, complexity, token_count, methods, true
FROM (SELECT *, string_split(coalesce(diff, ''), chr(10)) AS lines FROM listed)
