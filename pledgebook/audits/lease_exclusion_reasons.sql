WITH leases AS (
    SELECT idleaseparameters AS lease_id,
           (SELECT count(*) FROM keymetrics
            WHERE idlease = idleaseparameters AND deleted_at IS NULL) AS versions,
           (SELECT count(*) FROM totalleasecf
            WHERE idlease = idleaseparameters
              AND re_sync_status = 'Active' AND is_initial = 0) AS live,
           status, status_detail, closingdate
    FROM leaseparameters
)
SELECT lease_id,
       if(status IN ('ACTIVE', 'BOOKED', 'CURRENT', 'TERMINATED'), [], ['status'])
       || if(status_detail NOT IN ('RESTRUCTURED', 'SPECIAL CONDITIONS'), [], ['status_detail'])
       || if(closingdate BETWEEN DATE '2017-12-31' AND DATE '2023-11-30', [], ['closing_date'])
       || if(versions > 0, [], ['no_metrics'])
       || if(live > 0, [], ['no_cashflow']) AS reasons,
       len(reasons) = 0 AS eligible,
       if(eligible, versions, 0) AS report_rows
FROM leases
