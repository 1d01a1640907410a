WITH known AS (
    SELECT unnest(refactorings) AS name, generate_subscripts(refactorings, 1) AS place FROM vocabularies
), labelled AS (
    SELECT *, replace(lower(refactoring_type), ' ', '_') AS spelled
    FROM load_refactorings
    WHERE refactoring_type <> ''
), counted AS (
    SELECT min(coalesce(name, refactoring_type)) AS column_name, place, count(commit_hash) AS total,
        count(DISTINCT (project_name, commit_hash)) FILTER (WHERE commit_hash IS NOT NULL) AS n_commits
    FROM known FULL JOIN labelled ON name = spelled
    GROUP BY coalesce(name, lower(refactoring_type)), place
)
SELECT column_name, CAST(row_number() OVER (ORDER BY place NULLS FIRST, column_name) AS INTEGER) AS "position",
    place IS NOT NULL AS in_vocabulary, CAST(total AS DOUBLE) AS total, n_commits
FROM counted
