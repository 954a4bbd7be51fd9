WITH lessees AS (
    SELECT funder, lessee, count(*) AS leases, sum(cents) AS held,
           sum(sum(cents)) OVER (PARTITION BY funder) AS total
    FROM {{pooled_leases}} WHERE cents > 0 GROUP BY funder, lessee
)
SELECT funder, row_number() OVER (PARTITION BY funder ORDER BY held DESC, lessee)::INT AS place,
       lessee, leases, held::DOUBLE AS exposure, held / total AS share
FROM lessees
WHERE lessee IS NOT NULL
QUALIFY place <= 10
