WITH pairs AS (
    SELECT idleaseparameters, s.idleaseparameters AS source_id, e.idleaseparameters AS export_id,
           [if(s.status_detail IS DISTINCT FROM e.status_detail, 'status_detail', NULL),
            if(s.leasename IS DISTINCT FROM e.leasename, 'leasename', NULL),
            if(s.funder IS DISTINCT FROM e.funder, 'funder', NULL),
            if(s.product IS DISTINCT FROM e.product, 'product', NULL),
            if(s.status IS DISTINCT FROM e.status, 'status', NULL),
            if(s.draw IS DISTINCT FROM e.draw, 'draw', NULL),
            if(s.currency IS DISTINCT FROM e.currency, 'currency', NULL),
            if(s.fx IS DISTINCT FROM e.fx, 'fx', NULL),
            if(s.industry IS DISTINCT FROM e.industry, 'industry', NULL),
            if(s.equipmenttype IS DISTINCT FROM e.equipmenttype, 'equipmenttype', NULL),
            if(s.coupon IS DISTINCT FROM e.coupon, 'coupon', NULL),
            if(s.firstpaymentdate IS DISTINCT FROM e.firstpaymentdate, 'firstpaymentdate', NULL),
            if(s.duration IS DISTINCT FROM e.duration, 'duration', NULL),
            if(s.closingdate IS DISTINCT FROM e.closingdate, 'closingdate', NULL)] AS differing
    FROM leaseparameters s
    FULL JOIN (FROM {{lease_export_load}} WHERE reject_reason IS NULL) e USING (idleaseparameters)
), ids AS (
    SELECT idleaseparameters, count(DISTINCT source_id) AS source_rows,
           count(export_id) AS export_rows,
           count(*) FILTER (source_id = export_id AND list_count(differing) = 0) AS equal_rows,
           list(differing) AS differences
    FROM pairs GROUP BY idleaseparameters
)
SELECT idleaseparameters, source_rows, export_rows, equal_rows,
       CASE WHEN export_rows = 0 THEN 'missing' WHEN source_rows = 0 THEN 'extra'
            WHEN equal_rows < export_rows THEN 'changed' ELSE 'repeated' END AS verdict,
       if(verdict = 'changed',
          [c FOR c IN [list_max([d[n] FOR d IN differences]) FOR n IN range(1, 15)]
           IF c IS NOT NULL], []) AS changed_columns
FROM ids
WHERE (source_rows, export_rows, equal_rows) <> (1, 1, 1)
