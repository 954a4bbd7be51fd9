WITH stretches AS (
    SELECT lease_id, funder, cents,
           sum(cents) OVER (PARTITION BY funder ORDER BY lease_id) AS through,
           sum(cents) OVER (PARTITION BY funder) AS total
    FROM {{pooled_leases}} WHERE cents > 0
)
SELECT lease_id, funder, cents::DOUBLE AS exposure,
       len([k FOR k IN range(1, 26) IF (2 * k - 1) * total > 50 * (through - cents)
                                   AND (2 * k - 1) * total <= 50 * through])::INT AS hits,
       hits * total / 25 AS represented
FROM stretches
WHERE hits > 0
