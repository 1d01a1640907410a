SELECT project_name, commit_hash, found ->> 'type' AS refactoring_type,
    found ->> 'description' AS refactoring_detail,
    found ->> '$.leftSideLocations[0].filePath' AS refactoring_path,
    regexp_extract(refactoring_path, '(?s)^(.*)/', 1) AS package
FROM (SELECT project_name, commit_hash, unnest(refactorings) AS found FROM counted_report_entries)
