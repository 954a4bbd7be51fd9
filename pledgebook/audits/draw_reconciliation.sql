SELECT coalesce(idleaseparameters, idlease) AS lease_id, currency, draw, dmd_prin,
       dmd_prin - draw AS gap,
       CASE WHEN idleaseparameters IS NULL THEN 'no_lease' WHEN idlease IS NULL THEN 'no_schedule'
            WHEN gap IS NULL THEN 'unknown' WHEN gap > 1 THEN 'over' WHEN gap < -1 THEN 'under'
            ELSE 'agrees' END AS verdict
FROM leaseparameters FULL JOIN {{lease_scheduled_principal}} ON idlease = idleaseparameters
WHERE lease_id IS NOT NULL
