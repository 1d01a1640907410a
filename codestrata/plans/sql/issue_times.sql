SELECT *, row_number() OVER (PARTITION BY project_name ORDER BY issue_key) AS "position"
FROM (SELECT DISTINCT project_name, issue_key, time_spent FROM tracker_issues WHERE time_spent <> 0)
