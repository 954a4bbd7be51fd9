WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY lease_id ORDER BY ddate, cashflow_id)
           - row_number() OVER (PARTITION BY lease_id, days_late > 30 ORDER BY ddate, cashflow_id)
               AS run
    FROM {{instalment_settlement}}
)
SELECT lease_id, first(cashflow_id ORDER BY ddate, cashflow_id) AS first_cashflow_id,
       min(ddate) AS first_due, max(ddate) AS last_due, count(*) AS instalments,
       max(days_late) AS worst_days_late, sum(open_amount) AS open_amount
FROM numbered
WHERE days_late > 30
GROUP BY lease_id, run
HAVING count(*) >= 3
