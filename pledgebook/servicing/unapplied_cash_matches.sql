WITH unapplied AS MATERIALIZED (
    SELECT row_number() OVER () AS n, invoice_id, payment_date, net_amount, outcome
    FROM {{traced_payments}}
    WHERE outcome IN ('no_invoice', 'void_invoice', 'no_cashflow', 'lease_mismatch')
      AND net_amount > 0
)
SELECT invoice_id, payment_date, net_amount, outcome,
       count(cashflow_id) OVER (PARTITION BY n) AS candidates, ddate AS suggested_due,
       cashflow_id AS suggested_cashflow_id, lease_id AS suggested_lease_id
FROM unapplied
LEFT JOIN (FROM {{instalment_settlement}} WHERE settled_on IS NULL)
       ON open_amount = net_amount AND ddate BETWEEN payment_date - 45 AND payment_date + 45
QUALIFY row_number() OVER (
    PARTITION BY n ORDER BY abs(ddate - payment_date), ddate, cashflow_id) = 1
