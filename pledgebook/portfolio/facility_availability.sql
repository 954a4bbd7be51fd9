WITH drawings AS (
    SELECT funder, count(*) AS movements,
           (coalesce(sum(amount) FILTER (currency = 'MXN'), 0) / 17.2333::DOUBLE)
               ::VARCHAR::DECIMAL(38, 2)
               + coalesce(sum(amount) FILTER (currency IS DISTINCT FROM 'MXN'), 0) AS drawn
    FROM (SELECT DISTINCT * FROM facility_drawing)
    WHERE status = 'SETTLED' AND value_date <= DATE '2023-11-30'
    GROUP BY funder
), positions AS (
    SELECT coalesce(c.funder, d.funder) AS funder, coalesce(borrowing_base, 0) AS lent,
           coalesce(movements, 0) AS movements, coalesce(drawn, 0) AS owed
    FROM {{borrowing_base_certificate}} c
    FULL JOIN drawings d ON c.funder IS NOT DISTINCT FROM d.funder
)
SELECT funder, lent::DOUBLE AS borrowing_base, movements, owed::DOUBLE AS drawn,
       greatest(lent - owed, 0)::DOUBLE AS headroom, greatest(owed - lent, 0)::DOUBLE AS deficiency,
       if(lent > 0, owed / lent, NULL) AS utilisation
FROM positions
