FROM (
    SELECT cashflow_id, lease_id,
           greatest(1, (SELECT count(*) FROM vat WHERE idcf = c.cashflow_id)) AS scheduled_count,
           if(is_residualvalue = 1, 1, greatest(1, (
               SELECT count(DISTINCT [vatkept]) FROM vat
               WHERE idcf = c.cashflow_id AND idlease = c.lease_id)))
           * greatest(1, (
               SELECT count(DISTINCT [i.is_initial]) FROM invoice i
               WHERE i.cashflow_id = c.cashflow_id AND i.lease_id = c.lease_id
                 AND status_id IN (1, 3, 4))) AS due_count,
           count(*) OVER (PARTITION BY lease_id, dmonth, ipmt, ppmt, pmt, is_residualvalue, ddate,
                                       residualval::DECIMAL(38, 2) + buyout) - 1 AS twins
    FROM {{live_cashflows}} c
)
WHERE scheduled_count > 1 OR due_count > 1 OR twins > 0
