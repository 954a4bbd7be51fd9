SELECT *, realised / owed AS realised_share
FROM (SELECT product, currency, year(s.ddate)::INT AS due_year, count(*) AS residuals,
             count(settled_on) AS settled, sum(owed) AS owed,
             sum(CASE WHEN settled_on IS NOT NULL THEN owed WHEN paid > 0 THEN paid ELSE 0 END)
                 AS realised
      FROM {{instalment_settlement}} s
      JOIN totalleasecf ON idtotalleasecf = cashflow_id AND is_residualvalue = 1
      JOIN leaseparameters ON idleaseparameters = lease_id
      GROUP BY ALL)
