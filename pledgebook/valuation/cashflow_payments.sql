SELECT l.idleaseparameters, l.leasename, l.draw, t.dmonth, t.ipmt, t.ppmt, t.pmt,
       if(t.is_residualvalue = 1, 0, v.vatkept) AS vatkept,
       l.currency, l.fx,
       0::DECIMAL(38, 2) + t.residualval + t.buyout AS rv,
       t.is_residualvalue, i.is_initial, t.ddate,
       sum(CASE WHEN p.amount IS NULL THEN 0
                WHEN i.is_initial = 1 THEN t.pmt
                ELSE p.amount END) AS total_payment,
       sum(CASE WHEN p.amount_vat IS NULL THEN 0
                WHEN i.is_initial = 1 THEN 0::DECIMAL(38, 2) + t.pmt + v.vatkept
                ELSE p.amount_vat END) AS total_payment_vat
FROM totalleasecf t
JOIN leaseparameters l ON l.idleaseparameters = t.idlease
LEFT JOIN vat v ON v.idcf = t.idtotalleasecf AND v.idlease = t.idlease
LEFT JOIN (FROM invoice WHERE status_id IN (1, 3, 4)) i
       ON i.cashflow_id = t.idtotalleasecf AND i.lease_id = t.idlease
LEFT JOIN (FROM payment WHERE status_id IN (1, 3) AND payment_date <= DATE '2023-11-30') p
       ON p.invoice_id = i.id
WHERE t.re_sync_status = 'Active' AND t.is_initial = 0
GROUP BY ALL
