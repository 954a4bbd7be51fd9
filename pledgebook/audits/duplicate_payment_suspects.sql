WITH gaps AS (
    SELECT *, payment_date - lag(payment_date) OVER by_date AS gap
    FROM payment
    WHERE status_id IN (1, 3) AND invoice_id IS NOT NULL AND payment_date IS NOT NULL AND amount > 0
    WINDOW by_date AS (PARTITION BY invoice_id, amount ORDER BY payment_date)
), clustered AS (
    SELECT *,
           count(*) FILTER (gap > 3) OVER (PARTITION BY invoice_id, amount ORDER BY payment_date) n
    FROM gaps
)
SELECT invoice_id, amount, min(payment_date) AS first_date, max(payment_date) AS last_date,
       count(*) AS payments,
       count(*) - count(DISTINCT (status_id, payment_date, amount_vat, created_at))
           AS exact_repeats,
       sum(amount) - amount AS excess
FROM clustered
GROUP BY invoice_id, amount, n
HAVING count(*) >= 2
