-- Each analysed commit's entries in the newest valid refactoring report that names it.
SELECT project_name, entry ->> 'sha1' AS commit_hash, json_extract(entry, '$.refactorings[*]') AS refactorings
FROM (
    SELECT project_name, report_id,
        unnest(CASE WHEN json_valid(report) THEN json_extract(report, '$.commits[*]') END) AS entry
    FROM refactoring_reports
)
WHERE commit_hash IS NOT NULL
QUALIFY report_id = max(report_id) OVER (PARTITION BY project_name, commit_hash)
