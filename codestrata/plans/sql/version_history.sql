SELECT project_name, version,
    CAST(row_number() OVER (PARTITION BY project_name ORDER BY version_seq) AS INTEGER) AS oldest_rank,
    CAST(row_number() OVER (PARTITION BY project_name ORDER BY version_seq DESC) AS INTEGER) AS newest_rank
FROM load_project_versions SEMI JOIN load_commit_versions USING (project_name, version)
