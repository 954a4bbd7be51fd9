FROM (
    SELECT 'metrics_per_lease' AS check_name, idlease AS key_value, count(*) AS row_count,
           count(DISTINCT (ltvfacilityde, irr)) AS variants
    FROM keymetrics WHERE deleted_at IS NULL GROUP BY ALL
    UNION ALL
    SELECT 'vat_per_cashflow', idcf, count(*), count(DISTINCT (idlease, vatkept))
    FROM vat GROUP BY ALL
    UNION ALL
    SELECT 'invoices_per_cashflow', cashflow_id, count(*), count(DISTINCT (lease_id, is_initial))
    FROM invoice WHERE status_id IN (1, 3, 4) GROUP BY ALL
)
WHERE key_value IS NOT NULL AND row_count >= 2
