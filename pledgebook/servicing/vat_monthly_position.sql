WITH entries AS (
    SELECT currency, ddate AS day, if(is_residualvalue = 1, 0, greatest_vat) AS due, 0 AS collected
    FROM {{live_cashflows}} JOIN leaseparameters ON idleaseparameters = lease_id
    WHERE ddate <= DATE '2023-11-30'
    UNION ALL
    SELECT currency, payment_date, 0, coalesce(amount_vat, 0)
    FROM {{traced_payments}} WHERE outcome = 'applied'
)
SELECT currency, date_trunc('month', day)::DATE AS month_start, sum(due) AS vat_due,
       sum(collected) AS vat_collected,
       sum(vat_collected - vat_due) OVER (PARTITION BY currency ORDER BY month_start)
           AS surplus_to_date
FROM entries
GROUP BY currency, month_start
