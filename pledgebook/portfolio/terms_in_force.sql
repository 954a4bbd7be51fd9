SELECT funder, max_days_past_due, max_ltv, max_life,
       lessee_limit::DECIMAL(9, 6) AS lessee_limit, advance_rate::DECIMAL(9, 6) AS advance_rate
FROM facility WHERE effective_from <= DATE '2023-11-30' AND funder IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY funder ORDER BY effective_from DESC, terms_id DESC) = 1
