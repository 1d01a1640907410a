WITH RECURSIVE headers AS (
    SELECT project_name, version,
        replace(regexp_extract(code, ' package ( [\pL\pN_$]+ (?: \.  [\pL\pN_$]+ )*) ; ', 1), ' ', '')
            AS java_package,
        regexp_extract_all(
            code, ' import ( [\pL\pN_$]+ (?: \.  [\pL\pN_$]+ )*) \.  (?:[\pL\pN_$]+|\*)  ; ', 1
        ) AS imported
    FROM file_tokens
    WHERE java_package <> ''
), depends AS (
    SELECT DISTINCT project_name, version, java_package AS source, replace(unnest(imported), ' ', '') AS target
    FROM headers
), reaches AS (
    SELECT project_name, version, java_package AS source, java_package AS target FROM headers
    UNION
    SELECT r.project_name, r.version, r.source, d.target
    FROM reaches r
    JOIN depends d ON (d.project_name, d.version, d.source) = (r.project_name, r.version, r.target)
)
SELECT a.project_name, a.version, a.source AS java_package, min(a.target) AS group_name, count(*) AS group_size
FROM reaches a
JOIN reaches b ON (b.project_name, b.version, b.source, b.target) = (a.project_name, a.version, a.target, a.source)
GROUP BY ALL
