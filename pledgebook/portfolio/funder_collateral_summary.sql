SELECT (3 - grouping(funder) - grouping(currency) - grouping(product))::INT AS depth,
       funder, currency, product, count(*) AS leases, count(*) - count(cents) AS unvalued,
       round(sum(draw), 2) AS draw, round(sum(base_as_of_fx_date), 2) AS base,
       sum(cents)::DOUBLE AS exposure,
       sum(weight * coupon) / sum(weight) FILTER (coupon IS NOT NULL) AS avg_coupon,
       sum(weight * ltv) / sum(weight) FILTER (ltv IS NOT NULL) AS avg_ltv,
       sum(weight * life) / sum(weight) FILTER (life IS NOT NULL) AS avg_life
FROM (SELECT *, if(cents > 0, cents::DOUBLE, NULL) AS weight FROM {{pooled_leases}})
GROUP BY ROLLUP (funder, currency, product)
HAVING count(*) > 0
