WITH newest AS (
    SELECT idlease AS lease_id, dmonth, re_sync_status, ddate,
           coalesce(pmt, 0)::DECIMAL(38, 2) + coalesce(residualval, 0) + coalesce(buyout, 0) amount
    FROM totalleasecf
    WHERE is_initial = 0 AND idlease IS NOT NULL AND dmonth IS NOT NULL
    QUALIFY idtotalleasecf = max(idtotalleasecf) OVER (PARTITION BY idlease, dmonth, re_sync_status)
), superseded AS (FROM newest WHERE re_sync_status = 'Inactive')
SELECT lease_id, dmonth,
       CASE WHEN o.amount IS NULL THEN 'added' WHEN n.amount IS NULL THEN 'dropped'
            WHEN o.amount <> n.amount THEN 'repriced'
            WHEN o.ddate IS DISTINCT FROM n.ddate THEN 'moved' END AS movement,
       o.amount AS old_amount, n.amount AS new_amount, o.ddate AS old_date, n.ddate AS new_date
FROM superseded o FULL JOIN (FROM newest WHERE re_sync_status = 'Active') n USING (lease_id, dmonth)
WHERE movement IS NOT NULL AND lease_id IN (SELECT lease_id FROM superseded)
