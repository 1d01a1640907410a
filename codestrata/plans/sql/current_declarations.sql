-- The latest declaration of each project.
SELECT * REPLACE (lower(project_name) AS project_name)
FROM project_declarations
QUALIFY row_number() OVER (PARTITION BY lower(project_name) ORDER BY declaration_id DESC) = 1
