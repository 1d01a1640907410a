SELECT project_name, kind, arg_max(file_name, staged_at) AS file_name, max(staged_at) AS staged_at
FROM named_extracts
GROUP BY ALL
