WITH runs AS (
    SELECT as_of_date AS as_of, run_rate, status_list, status_detail_ignore
    FROM {{run_request_check}} JOIN run_request USING (request_id) WHERE is_latest
), leases AS (
    SELECT *, if(currency = 'MXN', run_rate, 1) AS at_run,
           if(currency = 'MXN', nullif(fx, 0), 1) AS at_closing
    FROM {{balances_by_run}} JOIN runs USING (as_of)
    JOIN leaseparameters ON idleaseparameters = lease_id
    JOIN keymetrics ON idlease = lease_id AND deleted_at IS NULL
    WHERE list_contains(status_list, status) AND status_detail IS NOT NULL
      AND NOT list_contains(status_detail_ignore, status_detail)
      AND closingdate BETWEEN DATE '2017-12-31' AND as_of
)
SELECT date_trunc('month', as_of)::DATE AS report_month, lease_id, nullif(funder, '') AS funder,
       nullif(status, '') AS status, nullif(upper(replace(currency, 'ß', 'SS')), '') AS currency,
       (draw / at_closing)::VARCHAR::DECIMAL(38, 2)::DOUBLE AS draw,
       (dmd_prin / at_run)::VARCHAR::DECIMAL(38, 2)::DOUBLE AS base_as_of_fx_date,
       (curr_dmd_prin / at_run)::VARCHAR::DECIMAL(38, 2)::DOUBLE AS base_curr_as_of_fx_date,
       (dmd_prin / at_closing)::VARCHAR::DECIMAL(38, 2)::DOUBLE AS base_as_of_closing_fx,
       (curr_dmd_prin / at_closing)::VARCHAR::DECIMAL(38, 2)::DOUBLE AS base_curr_as_of_closing_fx
FROM leases
