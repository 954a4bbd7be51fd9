WITH states AS (
    SELECT idleaseparameters AS lease_id, changed_at AS valid_from,
           if(change_type = 'D', NULL, [funder, status, status_detail]) AS state
    FROM lease_change
    QUALIFY row_number() OVER (PARTITION BY lease_id, changed_at ORDER BY change_id DESC) = 1
    UNION ALL
    SELECT idleaseparameters, NULL, [funder, status, status_detail] FROM leaseparameters
), turns AS (
    FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY lease_id ORDER BY valid_from NULLS FIRST)
), periods AS (
    SELECT *,
           lead(valid_from) OVER (PARTITION BY lease_id ORDER BY valid_from NULLS FIRST) AS valid_to
    FROM turns
)
SELECT lease_id,
       row_number() OVER (PARTITION BY lease_id ORDER BY valid_from NULLS FIRST)::INT AS version_no,
       state[1] AS funder, state[2] AS status, state[3] AS status_detail, valid_from, valid_to
FROM periods
WHERE state IS NOT NULL
