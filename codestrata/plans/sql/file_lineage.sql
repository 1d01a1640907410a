WITH RECURSIVE named AS (
    SELECT project_name, commit_hash, file_no, unnest([old_path, new_path]) AS path,
        unnest([new_path, old_path]) AS other
    FROM load_commit_changes
), reaches AS (
    SELECT project_name, path, path AS reached FROM named WHERE path IS NOT NULL
    UNION
    SELECT r.project_name, r.path, n.other
    FROM reaches r JOIN named n ON n.project_name = r.project_name AND n.path = r.reached AND n.other <> n.path
), lineages AS (
    SELECT project_name, path, min(reached) AS lineage_path, count(*) AS n_paths FROM reaches GROUP BY ALL
), counted AS (
    SELECT project_name, lineage_path, count(DISTINCT (commit_hash, file_no)) AS n_changes
    FROM lineages JOIN named USING (project_name, path) GROUP BY ALL
)
SELECT project_name, path, lineage_path, n_paths, n_changes
FROM lineages JOIN counted USING (project_name, lineage_path)
