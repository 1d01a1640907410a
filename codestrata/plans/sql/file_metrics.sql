WITH headers AS (
    SELECT *, [
        split_part(h, ' ', 2)
        FOR h IN regexp_extract_all(
            code,
            '(?: new | \. )? [\pL\pN_$]+  \( [^()]* \) (?: throws (?: [\pL\pN_$]+ | \. | , )*)? \{ '
        )
        IF NOT regexp_matches(h, '^ (?:(?:new|\.)  [^(]|(?:if|for|while|switch|catch|try|synchronized) )')
    ] AS methods
    FROM file_tokens
)
SELECT project_name, version, path, nloc, len(tokens) AS token_count,
    len(methods) + len([t FOR t IN tokens IF t IN ('if', 'for', 'while', 'case', 'catch', '&&', '||', '?')])
        AS ccn,
    methods
FROM headers
