WITH quarters AS (
    SELECT funder, currency, date_trunc('quarter', ddate)::DATE AS quarter_start,
           count(DISTINCT lease_id) AS leases,
           sum(coalesce(ipmt, 0)) AS interest, sum(coalesce(ppmt, 0)) AS principal,
           sum(coalesce(residualval, 0)) + sum(coalesce(buyout, 0)) AS residual,
           count(DISTINCT lease_id) FILTER (ddate = matures_on) AS maturing_leases
    FROM (SELECT *, max(ddate) OVER (PARTITION BY lease_id) AS matures_on FROM {{live_cashflows}})
    JOIN leaseparameters ON idleaseparameters = lease_id
    WHERE ddate > DATE '2023-11-30' AND status IN ('ACTIVE', 'BOOKED', 'CURRENT')
    GROUP BY ALL
)
SELECT *,
       coalesce(sum(principal + residual) OVER (
           PARTITION BY funder, currency ORDER BY quarter_start
           ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS remaining
FROM quarters
