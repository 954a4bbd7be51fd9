SELECT idleaseparameters AS lease_id, closingdate, fx, rate_date AS quote_date,
       mxn_per_usd AS market_rate, fx / mxn_per_usd AS ratio,
       CASE WHEN fx IS NULL OR fx <= 0 THEN 'no_fx' WHEN mxn_per_usd IS NULL THEN 'no_quote'
            WHEN ratio < 0.98 OR ratio > 1.02 THEN 'off_market' ELSE 'ok' END AS verdict
FROM leaseparameters LEFT JOIN {{daily_quotes}} ON rate_date BETWEEN closingdate - 7 AND closingdate
WHERE currency = 'MXN'
QUALIFY row_number() OVER (PARTITION BY lease_id ORDER BY rate_date DESC) = 1
