-- The tokens of each Java file. In "code", a literal is one quote and every token has a space on either side.
WITH scanned AS (
    SELECT project_name, version, path,
        [
            CASE WHEN t LIKE '//%' OR t LIKE '/*%' THEN regexp_extract(t, '\n')
                WHEN t[1] IN ('"', '''') THEN '"' ELSE t END
            FOR t IN regexp_extract_all(
                coalesce(content, ''),
                '//[^\n]*|/\*(?s:.*?)(?:\*/|$)|"(?:[^"\\\n]|\\[^\n])*"|''(?:[^''\\\n]|\\[^\n])*'''
                || '|[\pL\pN_$]+|&&|\|\||\n|[^\s\v\x85\pZ]'
            )
        ] AS pieces
    FROM source_files
    WHERE path ILIKE '%.java'
)
SELECT project_name, version, path,
    [t FOR t IN pieces IF t NOT IN ('', chr(10))] AS tokens,
    len([l FOR l IN string_split(coalesce(array_to_string(pieces, ''), ''), chr(10)) IF l <> '']) AS nloc,
    ' ' || coalesce(array_to_string(tokens, '  '), '') || ' ' AS code
FROM scanned
