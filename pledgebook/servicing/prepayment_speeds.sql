WITH receipts AS (
    SELECT cashflow_id, payment_date,
           sum(net_amount) OVER (PARTITION BY cashflow_id ORDER BY payment_date) AS by_end_of_day
    FROM {{traced_payments}} WHERE outcome = 'applied'
), instalments AS (
    SELECT funder, currency, closingdate, ddate, owed - coalesce(pmt, 0) + coalesce(ppmt, 0) amount,
           (SELECT min(payment_date) FROM receipts r
            WHERE r.cashflow_id = t.cashflow_id AND by_end_of_day >= owed
              AND payment_date < ddate - 30) AS prepaid_on
    FROM {{live_cashflows}} t JOIN leaseparameters ON idleaseparameters = lease_id
    WHERE ddate IS NOT NULL AND closingdate IS NOT NULL AND owed > 0 AND amount > 0
), flows AS (
    SELECT *, 'added' AS flow, closingdate AS dated FROM instalments
    UNION ALL
    SELECT *, 'scheduled', greatest(closingdate, ddate) FROM instalments WHERE prepaid_on IS NULL
    UNION ALL
    SELECT *, 'prepaid', greatest(closingdate, prepaid_on) FROM instalments WHERE prepaid_on NOTNULL
), calendar AS (
    SELECT funder, currency, 0 AS amount, 'added' AS flow,
           unnest(generate_series(date_trunc('month', min(dated)), DATE '2023-11-01',
                                  INTERVAL 1 MONTH))::DATE AS dated
    FROM flows GROUP BY funder, currency
), months AS (
    SELECT funder, currency, date_trunc('month', dated)::DATE AS month_start,
           sum(if(flow = 'added', amount, 0)) AS added,
           sum(if(flow = 'scheduled', amount, 0)) AS scheduled,
           sum(if(flow = 'prepaid', amount, 0)) AS prepaid
    FROM (FROM flows UNION ALL BY NAME FROM calendar) WHERE dated <= DATE '2023-11-30' GROUP BY ALL
)
SELECT *,
       sum(added - scheduled - prepaid) OVER (PARTITION BY funder, currency ORDER BY month_start)
           AS closing,
       prepaid / nullif(closing + prepaid, 0) AS monthly_rate,
       1 - pow(1 - monthly_rate, 12) AS annual_rate
FROM months
QUALIFY closing + scheduled + prepaid > 0
