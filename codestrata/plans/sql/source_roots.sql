SELECT DISTINCT project_name, version, regexp_extract(package, '(?s)^(.*/java/)org/', 1) AS source_root
FROM java_packages
WHERE contains(package, '/java/org/')
