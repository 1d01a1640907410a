SELECT project_name, nullif(repo_link, '') AS git_link, nullif(jira_link, '') AS jira_link
FROM current_declarations
