SELECT DISTINCT project_name, commit_hash, commit_message,
    regexp_extract(
        commit_message,
        '(?i)(?:^|[^\pL\pN_])(refactor[\pL\pN_]*|clean[ -]?up|tech(?:nical)? debt)(?:$|[^\pL\pN_])',
        1
    ) AS matched_text
FROM commit_records
WHERE matched_text <> ''
