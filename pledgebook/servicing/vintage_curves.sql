WITH leases AS (
    SELECT closingdate, min(ddate) FILTER (days_late > 90) + 91 AS went_bad,
           unnest(range(6, 61, 6))::INT AS age_months
    FROM {{instalment_settlement}} JOIN leaseparameters ON idleaseparameters = lease_id
    GROUP BY lease_id, closingdate
)
SELECT year(closingdate)::INT AS vintage, age_months, count(*) AS observed,
       count(*) FILTER (date_diff('month', closingdate, went_bad) <= age_months) AS gone_bad,
       gone_bad / observed AS bad_rate
FROM leases
WHERE date_diff('month', closingdate, DATE '2023-11-30') >= age_months
GROUP BY vintage, age_months
