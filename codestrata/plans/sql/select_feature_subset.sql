WITH RECURSIVE binned AS (
    SELECT project_name, issue_key, feature, bin_no::VARCHAR AS bin
    FROM feature_values JOIN discretize_features USING (feature)
    WHERE coalesce(lower_cut, upper_cut) IS NOT NULL
        AND round(value, 6) BETWEEN coalesce(lower_cut, '-inf'::DOUBLE) AND coalesce(upper_cut, 'inf'::DOUBLE)
), associations AS (
    SELECT a.feature, b.feature AS other,
        2 - 2 * entropy(a.bin || ' ' || b.bin) / (entropy(a.bin) + entropy(b.bin)) AS association
    FROM binned a
    JOIN (FROM binned UNION ALL SELECT project_name, issue_key, 'class_value', class_value FROM issue_dataset) b
        USING (project_name, issue_key)
    GROUP BY ALL
), relevances AS (
    SELECT feature, association AS relevance FROM associations WHERE other = 'class_value'
), subsets AS (
    SELECT []::VARCHAR[] AS picks, 0::DOUBLE AS relevance_sum, 0::DOUBLE AS overlap, 0::DOUBLE AS merit
    UNION ALL (
        WITH offers AS (
            SELECT picks, feature, merit, relevance_sum + relevance AS new_sum,
                overlap + coalesce(sum(association) FILTER (list_contains(picks, other)), 0) AS new_overlap,
                new_sum / sqrt(len(picks) + 1 + 2 * new_overlap) AS new_merit
            FROM subsets, relevances JOIN associations USING (feature)
            GROUP BY picks, feature, merit, relevance_sum, relevance, overlap
            HAVING NOT bool_or(list_contains(picks, other) AND association > 1 - 1e-9)
        ), best AS (
            FROM offers QUALIFY new_merit >= max(new_merit) OVER () - 1e-9 AND max(new_merit) OVER () > merit + 1e-9
        )
        SELECT picks || [feature], new_sum, new_overlap, new_merit FROM best QUALIFY feature = min(feature) OVER ()
    )
)
SELECT feature, coalesce(relevance, 0) AS relevance, len(picks)::INTEGER AS pick_no, merit
FROM (SELECT unnest(features) AS feature FROM vocabularies)
LEFT JOIN relevances USING (feature)
LEFT JOIN subsets ON picks[-1] = feature
