SELECT rate_date, mxn_per_usd
FROM fx_rate
WHERE mxn_per_usd > 0
QUALIFY row_number() OVER (
    PARTITION BY rate_date ORDER BY published_at DESC NULLS LAST, mxn_per_usd DESC) = 1
