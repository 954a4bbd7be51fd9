WITH pools AS (
    SELECT report_month, funder, list(lease_id) AS held,
           coalesce(sum(base_curr_as_of_fx_date::VARCHAR::DECIMAL(38, 2)), 0) AS cents
    FROM (SELECT DISTINCT * FROM {{valuation_requested_runs}})
    GROUP BY ALL
), paired AS (
    SELECT *, lag(report_month) OVER months AS previous_month, lag(held) OVER months AS held_before,
           lag(cents) OVER months AS cents_before
    FROM pools WINDOW months AS (PARTITION BY funder ORDER BY report_month)
)
SELECT report_month, funder, len(held) AS leases, cents::DOUBLE AS exposure, previous_month,
       list_unique(list_concat(held, held_before))::BIGINT - len(held_before) AS entered,
       len(held_before) + entered - len(held) AS dropped,
       (cents - cents_before)::DOUBLE AS exposure_change
FROM paired
