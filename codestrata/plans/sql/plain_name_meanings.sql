-- The full name that a word means in a file: by a single import, else in its own package, else by a wildcard import.
WITH wildcards AS (
    SELECT n.text_id, n.pos, n.name AS imported
    FROM java_names n
    JOIN java_tokens star ON star.text_id = n.text_id AND star.pos = n.pos + 2 * len(n.words)
    WHERE n.before = 'import' AND n.after = '.' AND star.token = '*' AND star.after = ';'
), offers AS (
    SELECT project_name, version, path, words[-1] AS word, name AS full_name, [1, pos] AS precedence
    FROM snapshot_java_files JOIN java_names USING (text_id)
    WHERE before = 'import' AND after = ';' AND len(words) > 1
    UNION ALL
    SELECT project_name, version, own.path, other.type_name, other.full_name, [2, 0]
    FROM snapshot_types own JOIN snapshot_types other USING (project_name, version)
    WHERE own.java_package IS NOT DISTINCT FROM other.java_package
    UNION ALL
    SELECT project_name, version, f.path, type_name, full_name, [3, pos]
    FROM snapshot_java_files f JOIN wildcards USING (text_id) JOIN snapshot_types USING (project_name, version)
    WHERE java_package = imported
)
SELECT project_name, version, path, word, arg_min(full_name, precedence) AS meaning FROM offers GROUP BY ALL
