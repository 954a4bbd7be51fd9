-- Every payment with its outcome and the columns of its cash flow and lease that reports need.
SELECT p.*, i.cashflow_id, i.lease_id, t.ddate, l.funder, l.currency,
       if(amount IS NULL, 0, amount::DECIMAL(38, 2) - coalesce(amount_vat, 0)) AS net_amount,
       CASE WHEN p.status_id IS NULL OR p.status_id NOT IN (1, 3) THEN 'not_cleared'
            WHEN payment_date IS NULL THEN 'undated'
            WHEN payment_date > DATE '2023-11-30' THEN 'after_cutoff'
            WHEN i.id IS NULL THEN 'no_invoice'
            WHEN i.status_id IS NULL OR i.status_id NOT IN (1, 3, 4) THEN 'void_invoice'
            WHEN t.idtotalleasecf IS NULL THEN 'no_cashflow'
            WHEN (i.lease_id = t.idlease) IS NOT TRUE THEN 'lease_mismatch'
            WHEN l.idleaseparameters IS NULL THEN 'no_lease'
            WHEN (t.re_sync_status = 'Active' AND t.is_initial = 0) IS NOT TRUE THEN 'not_live'
            ELSE 'applied' END AS outcome
FROM payment p
LEFT JOIN invoice i ON i.id = p.invoice_id
LEFT JOIN totalleasecf t ON t.idtotalleasecf = i.cashflow_id
LEFT JOIN leaseparameters l ON l.idleaseparameters = t.idlease
