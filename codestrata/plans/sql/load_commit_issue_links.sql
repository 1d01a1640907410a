-- A cited key is two neighbouring words with one hyphen between them.
WITH hyphenated AS (
    SELECT project_name, commit_hash,
        string_split(unnest(regexp_extract_all(commit_message, '[\pL\pN_-]+')), '-') AS words
    FROM commit_records
), cited AS (
    SELECT project_name, commit_hash, unnest([words[i] || '-' || words[i + 1] FOR i IN range(1, len(words))]) AS pair
    FROM hyphenated
)
SELECT DISTINCT i.project_name, issue_key, commit_hash
FROM tracker_issues i JOIN cited c ON c.project_name = i.project_name AND lower(pair) = lower(issue_key)
WHERE regexp_full_match(issue_key, '\w+-\d+') AND regexp_full_match(pair, '\w+-\d+')
