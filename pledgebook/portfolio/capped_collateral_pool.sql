-- Tries each number of capped industries and keeps the greatest pool that solves the equation.
WITH candidates AS (
    SELECT funder,
           sum(exposure) OVER (largest_first ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
               / (1 - 0.15 * (row_number() OVER largest_first - 1)) AS pool
    FROM {{industry_concentration}}
    WINDOW largest_first AS (PARTITION BY funder ORDER BY exposure DESC, industry)
), solutions AS (
    SELECT c.funder, pool
    FROM (SELECT DISTINCT * FROM candidates WHERE isfinite(pool)) c
    JOIN {{industry_concentration}} i ON i.funder IS NOT DISTINCT FROM c.funder
    GROUP BY ALL
    HAVING abs(sum(least(exposure, 0.15 * pool)) - pool) < 1e-11 * pool
), pools AS (
    SELECT *,
           (SELECT coalesce(max(pool), 0) FROM solutions s
            WHERE s.funder IS NOT DISTINCT FROM i.funder) AS pool
    FROM {{industry_concentration}} i
)
SELECT lease_id, p.funder, p.industry, base_curr_as_of_fx_date AS exposure,
       base_curr_as_of_fx_date * least(1, 0.15 * pool / p.exposure) AS admitted, pool
FROM {{pooled_leases}} l
JOIN pools p ON p.funder IS NOT DISTINCT FROM l.funder AND p.industry = l.trade
WHERE cents > 0
