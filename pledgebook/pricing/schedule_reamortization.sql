-- Works in whole cents and basis points.
WITH RECURSIVE loans AS MATERIALIZED (
    SELECT lease_id, (sum(ppmt) * 100)::HUGEINT AS balance,
           list_sort(list(DISTINCT date_trunc('month', ddate)::DATE)) AS months,
           (coupon::VARCHAR::DECIMAL(18, 4) * 10000)::INT + 200 AS points
    FROM {{live_cashflows}} JOIN leaseparameters ON idleaseparameters = lease_id
    WHERE is_residualvalue = 0 AND ddate > DATE '2023-11-30' AND coupon BETWEEN 0 AND 1
    GROUP BY lease_id, coupon
    HAVING sum(ppmt) > 0
), periods AS (
    SELECT lease_id, 0 AS n, 0::HUGEINT AS charge, 0::HUGEINT AS repaid, balance AS rest FROM loans
    UNION ALL
    SELECT lease_id, n + 1, due, paid_off, rest - paid_off
    FROM (SELECT *, (rest * points + 60000) // 120000 AS due,
                 round(balance * (points / 120000)
                       / (1 - (1 + points / 120000) ** (-len(months))))::HUGEINT AS annuity,
                 if(n + 1 = len(months), rest, least(rest, annuity - due)) AS paid_off
          FROM periods JOIN loans USING (lease_id)
          WHERE n < len(months))
)
SELECT lease_id, n AS period_no, months[n] AS month_start,
       (rest + repaid)::DECIMAL(36, 0) * 0.01 AS opening, charge::DECIMAL(36, 0) * 0.01 AS interest,
       repaid::DECIMAL(36, 0) * 0.01 AS principal, rest::DECIMAL(36, 0) * 0.01 AS closing
FROM periods JOIN loans USING (lease_id)
WHERE n > 0
