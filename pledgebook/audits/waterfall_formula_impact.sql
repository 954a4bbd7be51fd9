WITH paid AS (
    SELECT cashflow_id, sum(net_amount) AS net, sum(amount_vat) AS tax
    FROM {{traced_payments}} WHERE outcome = 'applied' GROUP BY ALL
), plain AS (
    SELECT lease_id,
           sum(greatest(0, coalesce(ppmt, 0)::DECIMAL(38, 2) + coalesce(residualval, 0)
                           + coalesce(buyout, 0)
                           - greatest(0, coalesce(net, 0) - coalesce(ipmt, 0)))
               + greatest(0, if(is_residualvalue = 1, 0, greatest_vat)
                             - greatest(0, coalesce(tax, 0)))) AS plain_due
    FROM {{live_cashflows}} LEFT JOIN paid USING (cashflow_id) GROUP BY ALL
)
SELECT lease_id, currency, curr_dmd_prin AS reported_due, plain_due,
       reported_due - plain_due AS difference
FROM {{lease_amounts_due}} JOIN plain ON lease_id = idleaseparameters
