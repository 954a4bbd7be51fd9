SELECT nullif(funder, '') AS funder, count(*) AS report_rows, count(DISTINCT lease_id) AS leases,
       coalesce(sum(base_curr_as_of_fx_date::VARCHAR::DECIMAL(38, 2)), 0)::DOUBLE AS control_total
FROM {{lease_valuation}}
GROUP BY ALL
