WITH months AS (
    SELECT funder, date_trunc('month', payment_date)::DATE AS month_start, count(*) AS payments,
           count(*) FILTER (currency = 'MXN' AND mxn_per_usd IS NULL) AS unconverted,
           coalesce(sum(net_amount / if(currency = 'MXN', mxn_per_usd, 1)), 0) AS collected_usd
    FROM (FROM {{traced_payments}} WHERE outcome = 'applied')
    ASOF LEFT JOIN {{daily_quotes}} ON payment_date >= rate_date
    GROUP BY ALL
)
SELECT *,
       sum(collected_usd) OVER (PARTITION BY funder, year(month_start) ORDER BY month_start)
           AS year_to_date_usd
FROM months
