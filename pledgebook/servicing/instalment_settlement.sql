WITH receipts AS (
    SELECT cashflow_id, payment_date, net_amount,
           sum(net_amount) OVER (PARTITION BY cashflow_id ORDER BY payment_date) AS by_end_of_day
    FROM {{traced_payments}} WHERE outcome = 'applied'
), settled AS (
    SELECT cashflow_id, lease_id, ddate, owed, coalesce(sum(net_amount), 0) AS paid,
           min(payment_date) FILTER (by_end_of_day >= owed) AS settled_on
    FROM {{live_cashflows}} LEFT JOIN receipts USING (cashflow_id)
    WHERE ddate <= DATE '2023-11-30' AND owed > 0
    GROUP BY cashflow_id, lease_id, ddate, owed
)
SELECT *, if(settled_on IS NULL, owed - paid, 0) AS open_amount,
       greatest(0, coalesce(settled_on, DATE '2023-11-30') - ddate)::INT AS days_late
FROM settled
