SELECT project_name, version, path, regexp_extract(replace(path, '\', '/'), '(?s)^(.*)/', 1) AS package
FROM source_files
JOIN load_project_versions USING (project_name, version)
JOIN current_declarations USING (project_name)
WHERE path ILIKE '%java' AND NOT coalesce(list_contains(omit_versions, version), false)
