WITH located AS (
    SELECT *, strpos(replace(path, '\', '/'), '/' || project_name || '/') AS start,
        substr(replace(path, '\', '/'), start + length(project_name) + 2) AS relative
    FROM (SELECT DISTINCT * FROM file_measures)
)
SELECT project_name, regexp_extract(relative, '(?s)^(.*)/', 1) AS package, version, count(*) AS pkg_files,
    CAST(sum(coalesce(nloc, 0)) AS BIGINT) AS pkg_loc,
    CAST(sum(coalesce(token_count, 0)) AS BIGINT) AS pkg_tokens,
    CAST(sum(coalesce(ccn, 0)) AS BIGINT) AS pkg_cc,
    pkg_loc / pkg_files AS pkg_average_loc, pkg_cc / pkg_files AS pkg_average_cc,
    pkg_tokens / pkg_files AS pkg_average_tokens
FROM located
WHERE start > 0
GROUP BY 1, 2, 3
HAVING bool_or(relative ILIKE '%java')
