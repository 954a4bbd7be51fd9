WITH known AS (
    FROM payment WHERE created_at IS NULL OR created_at < TIMESTAMPTZ '2023-12-01 00:00:00+00'
), at_close AS (
    WITH payment AS (FROM known) FROM {{lease_amounts_due}}
), late AS (
    SELECT lease_id AS idleaseparameters, count(*) AS payments
    FROM {{traced_payments}}
    WHERE outcome = 'applied' AND created_at >= TIMESTAMPTZ '2023-12-01 00:00:00+00'
    GROUP BY ALL
)
SELECT idleaseparameters AS lease_id, today.currency, at_close.curr_dmd_prin AS first_due,
       today.curr_dmd_prin AS final_due, final_due - first_due AS restatement,
       coalesce(payments, 0) AS late_payments
FROM {{lease_amounts_due}} today
JOIN at_close USING (idleaseparameters)
LEFT JOIN late USING (idleaseparameters)
