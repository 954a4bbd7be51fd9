WITH staged AS (
    SELECT lease_id, funder, cents, ltv, coalesce(days_past_due, 0) AS overdue,
           CASE WHEN overdue > 90 THEN 3 WHEN overdue > 30 THEN 2 ELSE 1 END AS stage,
           least([12, 36, 0][stage], life + 3)::INT AS horizon_months
    FROM {{pooled_leases}}
    LEFT JOIN (SELECT lease_id, days_past_due FROM {{arrears_aging}}) USING (lease_id)
    WHERE cents > 0
)
SELECT lease_id, funder, overdue AS days_past_due, stage, s.horizon_months, cents AS exposure,
       if(stage = 3, 1, p_over_90) AS default_chance,
       if(ltv > 0, greatest(0.1, 1 - 0.5 / ltv), 1) AS severity,
       cents * default_chance * severity AS expected_loss
FROM staged s
LEFT JOIN {{delinquency_projection}} p
       ON p.start_bucket = (overdue + 29) // 30 AND p.horizon_months = s.horizon_months
