WITH RECURSIVE counted AS (
    SELECT from_bucket, to_bucket, sum(leases) AS leases
    FROM {{delinquency_roll_rates}} WHERE from_bucket < 4 GROUP BY ALL
), moves AS MATERIALIZED (
    SELECT from_bucket, to_bucket, leases / sum(leases) OVER (PARTITION BY from_bucket) AS chance
    FROM counted
    UNION ALL
    SELECT b, b, 1 FROM range(5) buckets(b) WHERE b NOT IN (SELECT from_bucket FROM counted)
), paths AS (
    SELECT b::INT AS start_bucket, 0 AS horizon_months, b AS bucket, 1::DOUBLE AS p
    FROM range(4) buckets(b)
    UNION ALL
    SELECT start_bucket, horizon_months + 1, to_bucket, sum(p * chance)
    FROM paths JOIN moves ON from_bucket = bucket
    WHERE horizon_months < 36
    GROUP BY ALL
)
SELECT start_bucket, horizon_months,
       coalesce(sum(p) FILTER (bucket = 0), 0) AS p_current,
       coalesce(sum(p) FILTER (bucket = 4), 0) AS p_over_90
FROM paths
WHERE horizon_months > 0
GROUP BY ALL
