WITH states AS (
    SELECT idleaseparameters, changed_at, change_type <> 'D' AS present, funder, currency, draw
    FROM lease_change
    QUALIFY row_number() OVER (
        PARTITION BY idleaseparameters, changed_at ORDER BY change_id DESC) = 1
    UNION ALL
    SELECT idleaseparameters, NULL, true, funder, currency, draw FROM leaseparameters
), moves AS (
    SELECT *, lag(funder) OVER timeline AS from_funder
    FROM states
    WINDOW timeline AS (PARTITION BY idleaseparameters ORDER BY changed_at NULLS FIRST)
    QUALIFY present AND lag(present) OVER timeline AND funder IS DISTINCT FROM from_funder
)
SELECT date_trunc('month', make_timestamp(epoch_us(changed_at)))::DATE AS month_start, from_funder,
       funder AS to_funder, currency, count(*) AS transfers, sum(coalesce(draw, 0)) AS draw
FROM moves
GROUP BY ALL
