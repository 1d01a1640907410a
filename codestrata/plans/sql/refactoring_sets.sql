WITH RECURSIVE items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY project_name, commit_hash) AS basket,
        replace(lower(refactoring_type), ' ', '_') AS item
    FROM load_refactorings
    WHERE refactoring_type IS NOT NULL
), frequent AS (
    SELECT basket, [item] AS members FROM items
    UNION ALL
    SELECT basket, list_append(members, item)
    FROM frequent JOIN items USING (basket)
    WHERE item > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, item) >= greatest(3, (SELECT max(basket) FROM items) / 500)
)
SELECT array_to_string(members, ',') AS types, CAST(len(members) AS INTEGER) AS n_types, count(*) AS n_commits,
    count(*) / (SELECT max(basket) FROM items) AS support
FROM frequent
WHERE len(members) > 1
GROUP BY members
