SELECT invoice_id, payment_date, amount, amount_vat, net_amount, cashflow_id, lease_id, outcome
FROM {{traced_payments}}
