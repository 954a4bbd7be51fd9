WITH instalments AS (
    SELECT lease_id, ddate, coalesce(settled_on, DATE 'infinity') AS settled_on
    FROM {{instalment_settlement}}
), followed AS (
    SELECT lease_id, last_day(unnest(generate_series(
        date_trunc('month', min(ddate)),
        least(max(greatest(ddate, settled_on)), DATE '2023-11-30'), INTERVAL 1 MONTH))) AS month_end
    FROM instalments GROUP BY lease_id
), moves AS (
    SELECT f.lease_id, month_end,
           least(ceil(coalesce(month_end - min(ddate), 0) / 30), 4) AS to_bucket,
           lag(to_bucket) OVER (PARTITION BY f.lease_id ORDER BY month_end) AS from_bucket
    FROM followed f
    LEFT JOIN instalments i ON i.lease_id = f.lease_id AND ddate <= month_end
          AND settled_on > month_end
    GROUP BY f.lease_id, month_end
), months AS (
    SELECT funder, month_end, count(*) AS performing,
           count(*) FILTER (to_bucket IN (2, 3)) AS delinquent,
           count(*) FILTER (to_bucket = 4) AS defaulted
    FROM moves JOIN leaseparameters ON idleaseparameters = lease_id
    WHERE from_bucket < 4
    GROUP BY ALL
), ratios AS (
    SELECT m.*, sum(q.delinquent) / sum(q.performing) AS delinquency_ratio,
           12 * sum(q.defaulted) / sum(q.performing) AS default_rate
    FROM months m
    JOIN months q ON q.funder IS NOT DISTINCT FROM m.funder
     AND date_diff('month', q.month_end, m.month_end) BETWEEN 0 AND 2
    GROUP BY ALL
), triggers AS (
    SELECT *, (SELECT [max_delinquency_ratio, max_default_rate] FROM facility f
               WHERE f.funder = ratios.funder AND effective_from <= month_end
               ORDER BY effective_from DESC, terms_id DESC LIMIT 1) AS most
    FROM ratios
), tested AS (
    SELECT *, if(delinquency_ratio > most[1], ['delinquency_ratio'], [])
                  || if(default_rate > most[2], ['default_rate'], []) AS breaches,
           count(*) FILTER (breaches = []) OVER (PARTITION BY funder ORDER BY month_end) AS passed
    FROM triggers
)
SELECT * EXCLUDE (most, passed),
       (count(*) FILTER (breaches <> []) OVER (PARTITION BY funder, passed ORDER BY month_end))::INT
           AS months_in_breach
FROM tested
