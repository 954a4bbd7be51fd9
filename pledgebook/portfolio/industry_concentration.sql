WITH industries AS (
    SELECT funder, trade AS industry, count(*) AS leases, sum(cents) AS held,
           sum(sum(cents)) OVER (PARTITION BY funder) AS total
    FROM {{pooled_leases}} WHERE cents > 0 GROUP BY funder, trade
)
SELECT funder, industry, leases, held::DOUBLE AS exposure, held / total AS share,
       rank() OVER (PARTITION BY funder ORDER BY held DESC)::INT AS place,
       greatest(0, held - 0.15 * total)::DOUBLE AS excess,
       sum((held / total) ** 2) OVER (PARTITION BY funder) AS hhi
FROM industries
