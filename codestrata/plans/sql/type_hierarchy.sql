WITH RECURSIVE entries AS (
    SELECT project_name, version, type_id, if(contains(word, '.'), word, meaning) AS full_name
    FROM (SELECT *, unnest(supertypes) AS word FROM snapshot_types)
    LEFT JOIN plain_name_meanings USING (project_name, version, path, word)
), parents AS (
    SELECT DISTINCT e.type_id, t.type_id AS parent_id
    FROM entries e JOIN snapshot_types t USING (project_name, version, full_name)
    WHERE e.type_id <> t.type_id
), ancestors AS (
    SELECT type_id, parent_id AS ancestor_id, [type_id] AS route FROM parents
    UNION ALL
    SELECT a.type_id, p.parent_id, route || [ancestor_id]
    FROM ancestors a JOIN parents p ON p.type_id = a.ancestor_id
    WHERE NOT list_contains(route, p.parent_id)
), nearest AS (
    SELECT type_id, ancestor_id, min(len(route)) AS steps FROM ancestors GROUP BY ALL
)
SELECT project_name, version, path, type_no, full_name,
    (SELECT count(*) FROM parents p WHERE p.type_id = t.type_id) AS n_parents,
    (SELECT count(*) FROM parents p WHERE p.parent_id = t.type_id) AS n_children,
    (SELECT count(*) FROM nearest n WHERE n.type_id = t.type_id) AS n_ancestors,
    (SELECT coalesce(max(steps), 0)::INTEGER FROM nearest n WHERE n.type_id = t.type_id) AS depth
FROM snapshot_types t
