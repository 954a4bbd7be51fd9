-- Halves the range of factors 45 times.
WITH RECURSIVE finished AS (
    SELECT *, year(closingdate)::INT AS vintage,
           dense_rank() OVER (ORDER BY funder, currency, vintage) AS pool
    FROM leaseparameters WHERE status = 'TERMINATED' AND draw > 0 AND closingdate IS NOT NULL
), pools AS MATERIALIZED (
    SELECT pool, funder, currency, vintage, count(*) AS leases, sum(draw) AS outlay
    FROM finished GROUP BY ALL
), flows AS MATERIALIZED (
    SELECT pool, outlay, amount, (payment_date - closingdate) / 365 AS t
    FROM {{traced_payments}} JOIN finished ON idleaseparameters = lease_id JOIN pools USING (pool)
    WHERE outcome = 'applied' AND amount > 0 AND payment_date > closingdate
), halves AS (
    SELECT pool, 0 AS step, 0.1::DOUBLE AS low, 10.9::DOUBLE AS width
    FROM flows GROUP BY pool, outlay
    HAVING outlay BETWEEN sum(amount * 11 ** (-t)) AND sum(amount * 10 ** t)
    UNION ALL
    SELECT pool, step + 1,
           if(sum(amount * (low + width / 2) ** (-t)) > outlay, low + width / 2, low), width / 2
    FROM halves JOIN flows USING (pool)
    WHERE step < 45
    GROUP BY pool, step, low, width, outlay
)
SELECT funder, currency, vintage, leases, outlay,
       (SELECT coalesce(sum(amount), 0) FROM flows f WHERE f.pool = p.pool) AS received,
       low AS annual_factor
FROM pools p LEFT JOIN halves h ON h.pool = p.pool AND step = 45
