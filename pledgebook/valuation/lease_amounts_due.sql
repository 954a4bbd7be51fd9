SELECT idleaseparameters, currency, fx,
       round(principal)::DECIMAL(38, 2) AS ppmt_due,
       round(tax)::DECIMAL(38, 2) AS vat_due,
       round(residual)::DECIMAL(38, 2) AS rv_due,
       round(principal + tax + residual)::DECIMAL(38, 2) AS curr_dmd_prin
FROM (SELECT idleaseparameters, sum(ppmt_due) AS principal, sum(vat_due) AS tax,
             sum(rv_due) AS residual
      FROM {{cashflow_waterfall}} GROUP BY ALL)
JOIN leaseparameters USING (idleaseparameters)
