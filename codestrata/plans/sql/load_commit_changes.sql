SELECT DISTINCT project_name, commit_hash, file_no,
    nullif(replace(old_path, '\', '/'), '') AS old_path,
    nullif(replace(new_path, '\', '/'), '') AS new_path,
    change_type, diff,
    len([l FOR l IN lines IF l LIKE '+%' AND l NOT LIKE '+++%']) AS lines_added,
    len([l FOR l IN lines IF l LIKE '-%' AND l NOT LIKE '---%']) AS lines_removed,
    n_loc, complexity, token_count, methods
FROM (SELECT *, string_split(coalesce(diff, ''), chr(10)) AS lines FROM modified_files)
