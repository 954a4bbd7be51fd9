WITH earlier AS MATERIALIZED (FROM {{lease_valuation}}),
later AS MATERIALIZED (SELECT * EXCLUDE (refreshed) FROM {{valuation_incremental_refresh}}),
unmatched AS ((FROM earlier EXCEPT ALL FROM later) UNION ALL (FROM later EXCEPT ALL FROM earlier)),
sets AS (
    SELECT is_new, lease_id, count(*) AS n,
           list_sort(list(DISTINCT COLUMNS(* EXCLUDE (is_new, lease_id))))
    FROM (SELECT false AS is_new, * FROM earlier UNION ALL SELECT true, * FROM later)
    GROUP BY is_new, lease_id
)
SELECT lease_id,
       CASE WHEN a.n IS NULL THEN 'added' WHEN b.n IS NULL THEN 'removed'
            ELSE 'changed' END AS movement,
       coalesce(a.n, 0) AS old_rows, coalesce(b.n, 0) AS new_rows,
       a.base_curr_as_of_fx_date[1] AS old_base, b.base_curr_as_of_fx_date[1] AS new_base,
       [entry.key FOR entry IN map_entries(MAP {
           'funder': a.funder <> b.funder,
           'lease_name': a.lease_name <> b.lease_name,
           'product': a.product <> b.product,
           'status': a.status <> b.status,
           'draw': a.draw <> b.draw,
           'base_as_of_fx_date': a.base_as_of_fx_date <> b.base_as_of_fx_date,
           'base_curr_as_of_fx_date': a.base_curr_as_of_fx_date <> b.base_curr_as_of_fx_date,
           'base_as_of_closing_fx': a.base_as_of_closing_fx <> b.base_as_of_closing_fx,
           'base_curr_as_of_closing_fx':
               a.base_curr_as_of_closing_fx <> b.base_curr_as_of_closing_fx,
           'currency': a.currency <> b.currency,
           'closing_fx': a.closing_fx <> b.closing_fx,
           'industry': a.industry <> b.industry,
           'equipment_type': a.equipment_type <> b.equipment_type,
           'ltv': a.ltv <> b.ltv,
           'coupon': a.coupon <> b.coupon,
           'irr': a.irr <> b.irr,
           'first_payment_date': a.first_payment_date <> b.first_payment_date,
           'term': a.term <> b.term,
           'season': a.season <> b.season,
           'life': a.life <> b.life,
           'closing_date': a.closing_date <> b.closing_date}) IF entry.value] AS changed_columns
FROM (FROM sets WHERE NOT is_new) a FULL JOIN (FROM sets WHERE is_new) b USING (lease_id)
WHERE lease_id IN (SELECT lease_id FROM unmatched)
