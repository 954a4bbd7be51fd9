WITH instalments AS (
    SELECT *,
           max(ddate) FILTER (dmonth IS NOT NULL) OVER (
               PARTITION BY lease_id ORDER BY dmonth::BIGINT
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
    FROM {{live_cashflows}} WHERE is_residualvalue = 0
), figures AS (
    SELECT lease_id, count(*) AS instalments,
           if(duration < 1, 0, duration)
               - count(DISTINCT dmonth) FILTER (dmonth BETWEEN 1 AND duration) AS missing_months,
           coalesce(len([n FOR n IN map_values(histogram(dmonth)) IF n > 1]), 0) AS repeated_months,
           count(*) FILTER ((pmt = ipmt::DECIMAL(38, 2) + ppmt) IS NOT TRUE) AS split_errors,
           count(*) FILTER (dmonth IS NULL OR ddate IS NULL) AS unplaced,
           count(*) FILTER (dmonth IS NOT NULL AND ddate < latest_before) AS date_reversals
    FROM instalments JOIN leaseparameters ON idleaseparameters = lease_id
    GROUP BY lease_id, duration
)
SELECT *,
       (missing_months = 0 AND repeated_months = 0 AND split_errors = 0 AND unplaced = 0
        AND date_reversals = 0) IS TRUE AS sound
FROM figures
