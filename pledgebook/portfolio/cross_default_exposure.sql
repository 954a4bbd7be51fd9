WITH leases AS (
    SELECT idleaseparameters AS lease_id, l.funder, cents,
           nullif(regexp_replace(trim(regexp_replace(upper(replace(leasename, 'ß', 'SS')),
                                                     '[ \t\r\n]+', ' ', 'g'), ' '),
                                 ' [0-9]+$', ''), '') AS lessee,
           coalesce(days_past_due, 0) AS days_past_due,
           ((due_0_30 + due_31_60 + due_61_90 + due_over_90)
               / if(l.currency = 'MXN', 17.2333, 1)::DOUBLE)::VARCHAR::DECIMAL(38, 2) AS arrears
    FROM leaseparameters l
    LEFT JOIN {{arrears_aging}} a ON a.lease_id = idleaseparameters
    LEFT JOIN (SELECT lease_id, cents FROM {{pooled_leases}} WHERE cents > 0) p
           ON p.lease_id = idleaseparameters
)
SELECT sound.lease_id, sound.funder, lessee, sound.cents AS exposure, sound.days_past_due,
       count(*) AS defaulted_leases, coalesce(sum(bad.cents), 0) AS defaulted_exposure,
       sum(bad.arrears) AS defaulted_arrears,
       bool_or(bad.cents NOTNULL AND bad.funder IS NOT DISTINCT FROM sound.funder)
           AS visible_to_funder
FROM leases sound JOIN leases bad USING (lessee)
WHERE sound.cents NOTNULL AND sound.days_past_due <= 90 AND bad.days_past_due > 90
GROUP BY ALL
