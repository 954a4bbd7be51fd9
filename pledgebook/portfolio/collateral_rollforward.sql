WITH runs(run, as_of, rate) AS (
    VALUES ('a', DATE '2023-10-31', 18.0421::DOUBLE),
           ('b', DATE '2023-11-30', 18.0421::DOUBLE),
           ('c', DATE '2023-11-30', 17.2333::DOUBLE)
), valued AS (
    SELECT run, lease_id, funder,
           coalesce((curr_dmd_prin / if(currency = 'MXN', rate, 1))::VARCHAR::DECIMAL(38, 2), 0) due
    FROM {{balances_by_run}} JOIN runs USING (as_of)
    JOIN leaseparameters ON idleaseparameters = lease_id
    WHERE closingdate <= as_of AND lease_id IN (SELECT lease_id FROM {{lease_valuation}})
), leases AS (
    SELECT lease_id, funder, max(due) FILTER (run = 'a') AS a, max(due) FILTER (run = 'b') AS b,
           max(due) FILTER (run = 'c') AS c
    FROM valued GROUP BY ALL
)
SELECT funder, coalesce(sum(a), 0)::DOUBLE AS opening, count(*) FILTER (a IS NULL) AS new_leases,
       coalesce(sum(b) FILTER (a IS NULL), 0)::DOUBLE AS added,
       coalesce(sum(a - b), 0)::DOUBLE AS paid_down, sum(c - b)::DOUBLE AS fx_effect,
       sum(c)::DOUBLE AS closing
FROM leases
GROUP BY ALL
