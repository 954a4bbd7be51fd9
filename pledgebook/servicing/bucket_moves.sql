-- Each lease's delinquency bucket at a month end, and at the one before.
WITH observed AS (
    SELECT lease_id,
           last_day(unnest(generate_series(date_trunc('month', min(ddate)),
                                           date_trunc('month', max(ddate)),
                                           INTERVAL 1 MONTH))) AS month_end
    FROM {{instalment_settlement}} GROUP BY lease_id
), overdue AS (
    SELECT o.lease_id, month_end, coalesce(month_end - min(ddate), 0) AS days
    FROM observed o
    LEFT JOIN {{instalment_settlement}} s ON s.lease_id = o.lease_id AND ddate <= month_end
          AND coalesce(settled_on, DATE 'infinity') > month_end
    GROUP BY o.lease_id, month_end
)
SELECT lease_id, month_end,
       CASE WHEN days = 0 THEN 0 WHEN days <= 30 THEN 1 WHEN days <= 60 THEN 2
            WHEN days <= 90 THEN 3 ELSE 4 END AS to_bucket,
       lag(to_bucket) OVER (PARTITION BY lease_id ORDER BY month_end) AS from_bucket
FROM overdue
QUALIFY from_bucket IS NOT NULL
