SELECT c.cashflow_id, c.lease_id, ddate, owed, (DATE '2023-11-30' - ddate)::INT AS days_overdue,
       count(i.id) AS invoices,
       CASE WHEN bool_or(status_id IN (1, 3, 4)) THEN 'other_lease'
            WHEN count(i.id) > 0 THEN 'void_only' ELSE 'never_billed' END AS cause
FROM {{live_cashflows}} c LEFT JOIN invoice i ON i.cashflow_id = c.cashflow_id
WHERE ddate <= DATE '2023-11-30'
  AND NOT EXISTS (FROM invoice v WHERE v.cashflow_id = c.cashflow_id AND v.lease_id = c.lease_id
                                   AND v.status_id IN (1, 3, 4))
GROUP BY c.cashflow_id, c.lease_id, ddate, owed
