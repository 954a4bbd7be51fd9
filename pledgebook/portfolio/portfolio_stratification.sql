WITH measured AS (
    SELECT funder, cents,
           unnest([{metric: 'ltv', amount: ltv, edges: [0.6, 0.7, 0.8, 0.9]},
                   {metric: 'coupon', amount: coupon, edges: [0.10, 0.15, 0.20]},
                   {metric: 'season', amount: season, edges: [12, 24, 36, 48]},
                   {metric: 'life', amount: life, edges: [12, 24, 36, 48]},
                   {metric: 'draw', amount: draw, edges: [50000, 250000, 1000000]}]) AS m
    FROM {{pooled_leases}} WHERE cents > 0
), bands AS (
    SELECT funder, m.metric,
           if(m.amount IS NULL, -1, len([e FOR e IN m.edges IF e <= m.amount]))::INT AS band,
           count(*) AS leases, sum(cents)::DOUBLE AS exposure
    FROM measured GROUP BY ALL
)
SELECT *, exposure / sum(exposure) OVER (PARTITION BY funder, metric) AS share FROM bands
