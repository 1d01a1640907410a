SELECT project_name, version, regexp_extract(replace(path, '\', '/'), '(?s)^(.*)/', 1) AS package,
    count(*) AS n_java_files
FROM source_files
WHERE path ILIKE '%java'
GROUP BY ALL
