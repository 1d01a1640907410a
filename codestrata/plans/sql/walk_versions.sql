SELECT project_name, regexp_extract(replace(path, '\', '/'), '(?s)^(.*)/', 1) AS package, version,
    count(*) AS pkg_files, CAST(sum(nloc) AS BIGINT) AS pkg_loc,
    CAST(sum(token_count) AS BIGINT) AS pkg_tokens, CAST(sum(ccn) AS BIGINT) AS pkg_cc,
    avg(nloc) AS pkg_average_loc, avg(ccn) AS pkg_average_cc, avg(token_count) AS pkg_average_tokens
FROM file_metrics
JOIN load_project_versions USING (project_name, version)
JOIN current_declarations USING (project_name)
WHERE NOT coalesce(list_contains(omit_versions, version), false)
GROUP BY 1, 2, 3
