WITH debts AS (
    SELECT lease_id, cashflow_id,
           sum(owed) OVER (PARTITION BY lease_id ORDER BY ddate, cashflow_id) AS debt_to,
           debt_to - owed AS debt_from
    FROM {{instalment_settlement}}
), cash AS (
    SELECT lease_id, payment_date,
           sum(sum(net_amount)) OVER (PARTITION BY lease_id ORDER BY payment_date) AS cash_to,
           cash_to - sum(net_amount) AS cash_from
    FROM {{traced_payments}} WHERE outcome = 'applied'
    GROUP BY lease_id, payment_date HAVING sum(net_amount) > 0
)
SELECT lease_id, payment_date, cashflow_id,
       least(debt_to, cash_to) - greatest(debt_from, cash_from) AS allocated,
       debt_to <= cash_to AS completes
FROM cash JOIN debts USING (lease_id)
WHERE debt_from < cash_to AND cash_from < debt_to
UNION ALL
SELECT lease_id, payment_date, NULL, cash_to - greatest(cash_from, all_debts), false
FROM cash
LEFT JOIN (SELECT lease_id, max(debt_to) AS all_debts FROM debts GROUP BY ALL) USING (lease_id)
WHERE cash_to > coalesce(all_debts, 0)
