WITH ranked AS (
    SELECT feature, value, time_spent,
        rank() OVER (PARTITION BY feature ORDER BY round(value, 6))
            + (count(*) OVER (PARTITION BY feature, round(value, 6)) - 1) / 2 AS value_rank,
        rank() OVER (PARTITION BY feature ORDER BY time_spent)
            + (count(*) OVER (PARTITION BY feature, time_spent) - 1) / 2 AS time_rank
    FROM feature_values
), correlated AS (
    SELECT feature, corr(value, time_spent) AS pearson, corr(value_rank, time_rank) AS spearman
    FROM ranked
    GROUP BY feature
    HAVING min(value) < max(value) AND min(time_spent) < max(time_spent)
)
SELECT * FROM (SELECT unnest(features) AS feature FROM vocabularies) LEFT JOIN correlated USING (feature)
