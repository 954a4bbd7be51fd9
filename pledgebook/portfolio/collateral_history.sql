WITH runs AS (
    SELECT last_day(DATE '2023-11-01' - to_months(back::INT)) AS as_of FROM range(24) months(back)
), valued AS (
    SELECT funder, as_of AS valued_on, mxn_per_usd AS market_rate,
           (curr_dmd_prin / if(currency = 'MXN', mxn_per_usd, 1))::VARCHAR::DECIMAL(38, 2) AS due
    FROM {{balances_by_run}}
    JOIN leaseparameters ON idleaseparameters = lease_id
    ASOF LEFT JOIN {{daily_quotes}} ON as_of >= rate_date
    WHERE closingdate <= as_of AND lease_id IN (SELECT lease_id FROM {{lease_valuation}})
), months AS (
    SELECT funder, valued_on, market_rate, count(*) AS leases, count(*) - count(due) AS unvalued,
           coalesce(sum(due), 0) AS exposure
    FROM valued GROUP BY ALL
)
SELECT *, exposure - lag(exposure) OVER (PARTITION BY funder ORDER BY valued_on) AS exposure_change
FROM months
