-- Halves the range of factors 45 times.
WITH RECURSIVE flows AS MATERIALIZED (
    SELECT lease_id, draw, (owed + greatest_vat)::DOUBLE AS amount, (ddate - closingdate) / 365 AS t
    FROM {{live_cashflows}} JOIN leaseparameters ON idleaseparameters = lease_id
    WHERE ddate > closingdate AND owed + greatest_vat > 0
), halves AS (
    SELECT lease_id, 0 AS step, 0.1::DOUBLE AS low, 10.9::DOUBLE AS width
    FROM flows GROUP BY lease_id, draw
    HAVING draw BETWEEN sum(amount * 11 ** (-t)) AND sum(amount * 10 ** t)
    UNION ALL
    SELECT lease_id, step + 1,
           if(sum(amount * (low + width / 2) ** (-t)) > draw, low + width / 2, low), width / 2
    FROM halves JOIN flows USING (lease_id)
    WHERE step < 45
    GROUP BY lease_id, step, low, width, draw
)
SELECT idleaseparameters AS lease_id,
       (SELECT count(*) FROM flows f WHERE f.lease_id = idleaseparameters) AS inflows,
       low AS annual_factor,
       (SELECT max(irr) FROM keymetrics
        WHERE idlease = idleaseparameters AND deleted_at IS NULL AND irr <> 0) AS entered_irr
FROM leaseparameters LEFT JOIN halves h ON h.lease_id = idleaseparameters AND step = 45
WHERE draw > 0 AND closingdate IS NOT NULL
