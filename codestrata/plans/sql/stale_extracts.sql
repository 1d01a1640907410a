SELECT e.file_name, project_name, kind, e.staged_at, l.file_name AS superseded_by,
    coalesce(strlen(content), 0) AS n_bytes
FROM named_extracts e JOIN latest_extracts l USING (project_name, kind)
WHERE e.staged_at < l.staged_at
