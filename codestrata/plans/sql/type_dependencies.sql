WITH RECURSIVE mentions AS (
    SELECT text_id, words, arg_max(type_no, kind_pos) AS type_no
    FROM java_names JOIN java_types USING (text_id)
    WHERE before <> '.' AND pos BETWEEN kind_pos AND closes
    GROUP BY text_id, pos, words
    HAVING pos > max(kind_pos) + 1
), placed AS (
    SELECT DISTINCT project_name, version, path, type_id, words, words[1] AS word
    FROM snapshot_types JOIN mentions USING (text_id, type_no)
), meant AS (
    SELECT project_name, version, type_id, meaning AS full_name
    FROM placed JOIN plain_name_meanings USING (project_name, version, path, word)
    UNION
    SELECT project_name, version, type_id, unnest([array_to_string(words[:n], '.') FOR n IN range(2, len(words) + 1)])
    FROM placed
), uses AS (
    SELECT m.type_id AS source, t.type_id AS target
    FROM meant m JOIN snapshot_types t USING (project_name, version, full_name)
    WHERE source <> target
), reaches AS (
    SELECT type_id AS source, type_id AS target FROM snapshot_types
    UNION
    SELECT r.source, u.target FROM reaches r JOIN uses u ON u.source = r.target
), cycles AS (
    SELECT a.source AS type_id, count(*) AS cycle_size
    FROM reaches a JOIN reaches b ON b.source = a.target AND b.target = a.source
    GROUP BY ALL
)
SELECT project_name, version, path, type_no, full_name,
    (SELECT count(*) FROM uses WHERE target = type_id) AS fan_in,
    (SELECT count(*) FROM uses WHERE source = type_id) AS fan_out,
    cycle_size
FROM snapshot_types JOIN cycles USING (type_id)
