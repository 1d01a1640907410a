-- Each list of three figures is for a whole interval, for its side below a cut, and for its side above.
WITH RECURSIVE counted AS (
    SELECT feature, round(value, 6) AS value, count(*) FILTER (class_value = 'Low') AS n_low,
        count(*) FILTER (class_value = 'Medium') AS n_medium, count(*) FILTER (class_value = 'High') AS n_high
    FROM feature_values
    GROUP BY ALL
), intervals AS (
    SELECT DISTINCT feature, '-inf'::DOUBLE AS lower_cut, 'inf'::DOUBLE AS upper_cut FROM counted
    UNION ALL (
        WITH cuts AS (
            SELECT feature, lower_cut, upper_cut, (value + lead(value) OVER so_far) / 2 AS cut,
                [sum(n_low) OVER so_far, sum(n_medium) OVER so_far, sum(n_high) OVER so_far] AS below,
                [sum(n_low) OVER inside, sum(n_medium) OVER inside, sum(n_high) OVER inside] AS whole
            FROM intervals JOIN counted USING (feature)
            WHERE value BETWEEN lower_cut AND upper_cut
            WINDOW inside AS (PARTITION BY feature, lower_cut), so_far AS (inside ORDER BY value)
        ), measured AS (
            SELECT *, [whole, below, [whole[i] - below[i] FOR i IN [1, 2, 3]]] AS sides,
                [list_sum(side) FOR side IN sides] AS n, [len([c FOR c IN side IF c > 0]) FOR side IN sides] AS k,
                [log2(list_sum(side)) - list_sum([c * log2(greatest(c, 1)) FOR c IN side]) / list_sum(side) FOR side IN sides] AS e
            FROM cuts
            WHERE cut IS NOT NULL
        ), best AS (
            SELECT *, e[1] - (n[2] * e[2] + n[3] * e[3]) / n[1] AS gain
            FROM measured
            QUALIFY gain >= max(gain) OVER (PARTITION BY feature, lower_cut) - 1e-9
        )
        SELECT feature, unnest([lower_cut, cut]), unnest([cut, upper_cut])
        FROM (FROM best QUALIFY cut = min(cut) OVER (PARTITION BY feature, lower_cut))
        WHERE gain > (log2(n[1] - 1) + log2(3 ** k[1] - 2) - k[1] * e[1] + k[2] * e[2] + k[3] * e[3]) / n[1]
    )
), bins AS (
    SELECT feature, lower_cut, min(upper_cut) AS upper_cut FROM intervals GROUP BY ALL
)
SELECT feature, (row_number() OVER (PARTITION BY feature ORDER BY b.lower_cut))::INTEGER AS bin_no,
    if(isinf(b.lower_cut), NULL, b.lower_cut) AS lower_cut, if(isinf(b.upper_cut), NULL, b.upper_cut) AS upper_cut,
    sum(n_low)::BIGINT AS n_low, sum(n_medium)::BIGINT AS n_medium, sum(n_high)::BIGINT AS n_high
FROM bins b JOIN counted USING (feature)
WHERE value BETWEEN b.lower_cut AND b.upper_cut
GROUP BY feature, b.lower_cut, b.upper_cut
