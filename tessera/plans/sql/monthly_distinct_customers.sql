WITH cur AS (
  SELECT * FROM rental
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
r AS (SELECT strftime(rental_date, '%Y-%m') AS month, count(DISTINCT customer_id) AS renters
      FROM cur GROUP BY 1),
p AS (SELECT strftime(payment_date, '%Y-%m') AS month, count(DISTINCT customer_id) AS payers
      FROM payment GROUP BY 1)
SELECT coalesce(r.month, p.month) AS month, coalesce(r.renters, 0) AS renters,
       coalesce(p.payers, 0) AS payers
FROM r FULL JOIN p ON p.month = r.month
