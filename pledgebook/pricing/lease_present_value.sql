WITH future AS (
    SELECT lease_id, owed, (ddate - DATE '2023-11-30') / 365 AS t,
           if(coupon BETWEEN 0 AND 1, coupon, NULL) AS rate,
           owed / (1 + rate / 12) ** (12 * t) AS worth,
           owed / (1 + (rate + 0.02) / 12) ** (12 * t) AS stressed
    FROM {{live_cashflows}} JOIN leaseparameters ON idleaseparameters = lease_id
    WHERE ddate > DATE '2023-11-30' AND owed > 0
)
SELECT lease_id, count(*) AS cashflows, sum(owed) AS undiscounted, sum(worth) AS present_value,
       sum(stressed) AS stressed_value, sum(t * worth) / nullif(sum(worth), 0) AS duration_years
FROM future
GROUP BY ALL
