WITH cur AS (SELECT DISTINCT rental_id, customer_id, rental_date FROM rental
  QUALIFY rank() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
pays AS (SELECT DISTINCT payment_id, rental_id, customer_id, amount, payment_date FROM payment),
judged AS (
  SELECT c.rental_id, c.customer_id, c.rental_date, count(p.payment_id) AS payments,
    coalesce(sum(p.amount), 0)::DECIMAL(18, 2) AS paid, coalesce(sum(p.amount), 0) <= 0 AS unpaid,
    coalesce(bool_or(p.customer_id <> c.customer_id), false) AS other_payer,
    coalesce(bool_or(p.payment_date < c.rental_date), false) AS paid_early
  FROM cur c LEFT JOIN pays p USING (rental_id) GROUP BY ALL)
SELECT * FROM judged WHERE unpaid OR other_payer OR paid_early
