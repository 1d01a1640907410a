WITH centred AS (
    SELECT feature, class_value, value, avg(value) OVER (PARTITION BY feature) AS overall,
        avg(value) OVER in_class AS mean, min(value) OVER in_class < max(value) OVER in_class AS varies
    FROM feature_values
    WINDOW in_class AS (PARTITION BY feature, class_value)
), scores AS (
    SELECT feature, count(DISTINCT class_value) AS k,
        CASE WHEN k > 1 AND bool_or(varies)
            THEN (sum((mean - overall) ** 2) / (k - 1)) / (sum((value - mean) ** 2) / (count(*) - k))
        END AS f_score
    FROM centred
    GROUP BY feature
)
SELECT feature, f_score,
    CAST(row_number() OVER (ORDER BY round(f_score, 6) DESC NULLS LAST, feature) AS INTEGER) AS feature_rank
FROM (SELECT unnest(features) AS feature FROM vocabularies) LEFT JOIN scores USING (feature)
