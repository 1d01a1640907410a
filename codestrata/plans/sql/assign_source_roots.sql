SELECT f.project_name, f.version, f.path, arg_max(r.source_root, length(r.source_root)) AS source_root,
    substr(replace(f.path, '\', '/'), max(length(r.source_root)) + 1) AS relative_path
FROM source_files f
LEFT JOIN source_roots r
    ON r.project_name = f.project_name AND r.version = f.version
    AND starts_with(replace(f.path, '\', '/'), r.source_root)
WHERE f.path ILIKE '%java'
GROUP BY 1, 2, 3
