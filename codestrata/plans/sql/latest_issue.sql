SELECT project_name, issue_key,
    TRY_CAST(regexp_extract(issue_key, '^[^-]*-([0-9]+)$', 1) AS BIGINT) AS issue_number, creation_date
FROM tracker_issues
QUALIFY row_number() OVER (
    PARTITION BY project_name
    ORDER BY creation_date DESC NULLS LAST, issue_number DESC NULLS LAST, issue_key DESC
) = 1
