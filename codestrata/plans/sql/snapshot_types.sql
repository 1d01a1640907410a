-- Each type of each snapshot with its declared package, its full name and a number of its own.
WITH packages AS (
    SELECT text_id, arg_min(name, pos) AS java_package FROM java_names WHERE before = 'package' AND after = ';' GROUP BY ALL
)
SELECT * EXCLUDE (content), concat_ws('.', java_package, type_name) AS full_name,
    row_number() OVER (ORDER BY project_name, version, path, type_no) AS type_id
FROM snapshot_java_files JOIN java_types USING (text_id) LEFT JOIN packages USING (text_id)
