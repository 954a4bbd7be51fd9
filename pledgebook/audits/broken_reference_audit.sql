WITH to_leases AS (
    SELECT 'keymetrics.idlease' AS link_name, idlease AS ref_value FROM keymetrics
    UNION ALL SELECT 'totalleasecf.idlease', idlease FROM totalleasecf
    UNION ALL SELECT 'vat.idlease', idlease FROM vat
    UNION ALL SELECT 'invoice.lease_id', lease_id FROM invoice
), to_cashflows AS (
    SELECT 'vat.idcf' AS link_name, idcf AS ref_value, idlease AS own_lease FROM vat
    UNION ALL SELECT 'invoice.cashflow_id', cashflow_id, lease_id FROM invoice
), checked AS (
    SELECT link_name, ref_value, idleaseparameters IS NULL AS is_unknown, false AS crosses
    FROM to_leases LEFT JOIN leaseparameters ON idleaseparameters = ref_value
    UNION ALL
    SELECT link_name, ref_value, idtotalleasecf IS NULL, idlease <> own_lease
    FROM to_cashflows LEFT JOIN totalleasecf ON idtotalleasecf = ref_value
    UNION ALL
    SELECT 'payment.invoice_id', invoice_id, id IS NULL, false
    FROM payment LEFT JOIN invoice ON id = invoice_id
)
SELECT link_name,
       CASE WHEN ref_value IS NULL THEN 'missing' WHEN is_unknown THEN 'unknown'
            ELSE 'other_lease' END AS problem,
       ref_value, count(*) AS row_count
FROM checked
WHERE is_unknown OR crosses
GROUP BY ALL
