WITH mentioned AS (
    SELECT project_name, 'unknown_parents' AS check_name, unnest(parents) AS commit_hash FROM commit_records
    UNION SELECT project_name, 'unknown_changed_commits', commit_hash FROM modified_files
    UNION SELECT project_name, 'unknown_refactored_commits', commit_hash FROM load_refactorings
    UNION SELECT project_name, 'unknown_tagged_commits', commit_hash FROM load_project_versions
), counted AS (
    SELECT project_name, check_name, count(commit_hash) AS n_found
    FROM mentioned ANTI JOIN commit_records USING (project_name, commit_hash) GROUP BY 1, 2
    UNION ALL
    SELECT project_name, 'repeated_commits', count(*) - count(DISTINCT commit_hash)
    FROM commit_records GROUP BY 1
    UNION ALL
    SELECT project_name, 'repeated_changes', count(*) - count(DISTINCT (commit_hash, file_no))
    FROM modified_files GROUP BY 1
    UNION ALL
    SELECT project_name, 'repeated_issues', count(*) - count(DISTINCT issue_key)
    FROM tracker_issues GROUP BY 1
    UNION ALL
    SELECT project_name, 'undeclared_commits', count(*)
    FROM load_commits ANTI JOIN load_projects USING (project_name) GROUP BY 1
    UNION ALL
    SELECT project_name, 'unversioned_commits', count(*)
    FROM load_commits ANTI JOIN load_commit_versions USING (project_name, commit_hash) GROUP BY 1
    UNION ALL
    SELECT project_name, 'unmeasured_smell_packages', count(DISTINCT (package, version))
    FROM load_smells ANTI JOIN load_static_metrics USING (project_name, package, version) GROUP BY 1
    UNION ALL
    SELECT project_name, 'shared_commits', count(*)
    FROM (SELECT project_name FROM load_commits QUALIFY count(*) OVER (PARTITION BY commit_hash) > 1) GROUP BY 1
)
SELECT * FROM counted WHERE n_found > 0
