-- Live cash flows of known leases, with what they ask for and their greatest VAT.
SELECT t.* RENAME (idtotalleasecf AS cashflow_id, idlease AS lease_id),
       coalesce(pmt, 0)::DECIMAL(38, 2) + coalesce(residualval, 0) + coalesce(buyout, 0) AS owed,
       coalesce((SELECT max(vatkept) FROM vat v
                 WHERE v.idcf = t.idtotalleasecf AND v.idlease = t.idlease), 0) AS greatest_vat
FROM totalleasecf t
WHERE re_sync_status = 'Active' AND is_initial = 0
  AND idlease IN (SELECT idleaseparameters FROM leaseparameters)
