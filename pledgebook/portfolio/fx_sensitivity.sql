WITH shocked AS (
    SELECT funder, shock_pct, 17.2333::DOUBLE * (1 + shock_pct / 100) AS run_rate,
           if(d.currency = 'MXN', run_rate, 1) AS divisor,
           (dmd_prin / divisor)::VARCHAR::DECIMAL(38, 2) AS scheduled,
           (curr_dmd_prin / divisor)::VARCHAR::DECIMAL(38, 2) AS due,
           cents AS unshocked, base_curr_as_of_closing_fx::VARCHAR::DECIMAL(38, 2) AS at_closing
    FROM (SELECT *, unnest([-20, -10, -5, 0, 5, 10, 20]) AS shock_pct FROM {{pooled_leases}})
    JOIN {{lease_amounts_due}} d ON idleaseparameters = lease_id
    JOIN {{lease_scheduled_principal}} ON idlease = lease_id
)
SELECT funder, shock_pct, run_rate,
       coalesce(sum(scheduled), 0)::DOUBLE AS base,
       coalesce(sum(due), 0)::DOUBLE AS exposure,
       coalesce(sum(due - unshocked), 0)::DOUBLE AS exposure_change,
       coalesce(sum(due - at_closing), 0)::DOUBLE AS gain_since_closing
FROM shocked
GROUP BY ALL
