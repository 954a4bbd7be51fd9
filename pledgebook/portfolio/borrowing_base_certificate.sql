WITH screened AS (
    SELECT funder, lease_id, cents, lessee, lessee_limit, advance_rate,
           CASE WHEN coalesce(days_past_due, 0) > max_days_past_due THEN 'past_due'
                WHEN coalesce(ltv, 'infinity') > max_ltv THEN 'high_ltv'
                WHEN coalesce(life, 'infinity') > max_life THEN 'long_life'
                ELSE 'eligible' END AS standing
    FROM {{pooled_leases}}
    LEFT JOIN (SELECT lease_id, days_past_due FROM {{arrears_aging}}) USING (lease_id)
    LEFT JOIN {{terms_in_force}} USING (funder)
    WHERE cents > 0
), lessees AS (
    SELECT funder, sum(cents) - round(
               lessee_limit * (sum(sum(cents)) OVER (PARTITION BY funder))::DECIMAL(26, 2), 2) above
    FROM screened WHERE standing = 'eligible'
    GROUP BY funder, lessee_limit, lessee, if(lessee IS NULL, lease_id, NULL)
), funders AS (
    SELECT funder, advance_rate, count(*) AS leases, sum(cents) AS gross,
           sum(if(standing = 'past_due', cents, 0)) AS past_due,
           sum(if(standing = 'high_ltv', cents, 0)) AS high_ltv,
           sum(if(standing = 'long_life', cents, 0)) AS long_life,
           sum(if(standing = 'eligible', cents, 0)) AS eligible
    FROM screened GROUP BY ALL
), limited AS (
    SELECT *, (SELECT coalesce(sum(above), 0) FROM lessees
               WHERE above > 0 AND lessees.funder IS NOT DISTINCT FROM funders.funder) lessee_excess
    FROM funders
)
SELECT * EXCLUDE (advance_rate), eligible - lessee_excess AS net_pool,
       coalesce(advance_rate * net_pool::DECIMAL(26, 2), 0)::DECIMAL(38, 2) AS borrowing_base
FROM limited
