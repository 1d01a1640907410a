WITH sizes AS (
    SELECT source, sum(coalesce(length(text), 0) + 1)::DOUBLE AS size FROM documents GROUP BY source
), rates AS (
    SELECT source, sqrt(size) / sum(sqrt(size)) OVER () * sum(size) OVER () / size AS rate FROM sizes
), distribution AS (
    SELECT source, n, sum(exp(n * ln(rate) - rate - lgamma(n + 1))) OVER (PARTITION BY source ORDER BY n) AS at_most
    FROM (SELECT source, rate, unnest(range((2 * rate + 100)::BIGINT)) AS n FROM rates)
)
SELECT documents.*,
       n AS copy_no,
       ('0x' || md5('0:' || doc_id || ':' || n)[:13])::BIGINT AS shuffle_key
FROM documents JOIN distribution ON documents.source IS NOT DISTINCT FROM distribution.source
WHERE at_most <= ('0x' || md5('0:' || doc_id)[:13])::BIGINT / pow(2, 52)
ORDER BY shuffle_key
