SELECT lease_id, entry_date, sum(charge) AS charged, sum(receipt) AS received,
       sum(charged - received) OVER (PARTITION BY lease_id ORDER BY entry_date) AS balance
FROM (SELECT lease_id, ddate AS entry_date, owed AS charge, 0 AS receipt
      FROM {{instalment_settlement}}
      UNION ALL
      SELECT lease_id, payment_date, 0, net_amount
      FROM {{traced_payments}} WHERE outcome = 'applied')
GROUP BY lease_id, entry_date
