-- Each lease's balances for every `as_of` of a relation `runs`. Each date gets its own copy of the
-- books, with the date inside every id and with only the payments made by then.
WITH dates AS (SELECT list(DISTINCT as_of) AS days FROM runs),
l AS (SELECT *, unnest((FROM dates)) AS d FROM leaseparameters),
t AS (SELECT *, unnest((FROM dates)) AS d FROM totalleasecf),
v AS (SELECT *, unnest((FROM dates)) AS d FROM vat),
i AS (SELECT *, unnest((FROM dates)) AS d FROM invoice),
p AS (SELECT *, unnest((FROM dates)) AS d FROM payment),
dues AS (
    WITH leaseparameters AS (
        SELECT * REPLACE ({d: d, n: idleaseparameters} AS idleaseparameters) FROM l),
    totalleasecf AS (SELECT * REPLACE ({d: d, n: idlease} AS idlease) FROM t),
    vat AS (SELECT * REPLACE ({d: d, n: idlease} AS idlease) FROM v),
    invoice AS (SELECT * REPLACE ({d: d, n: id} AS id, {d: d, n: lease_id} AS lease_id) FROM i),
    payment AS (
        SELECT * REPLACE ({d: d, n: invoice_id} AS invoice_id, DATE '1900-01-01' AS payment_date)
        FROM (FROM p WHERE payment_date <= d))
    FROM {{lease_amounts_due}}
)
SELECT idleaseparameters.d AS as_of, idlease AS lease_id, dmd_prin, curr_dmd_prin
FROM dues JOIN {{lease_scheduled_principal}} ON idlease = idleaseparameters.n
