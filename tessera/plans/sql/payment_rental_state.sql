WITH pays AS (SELECT DISTINCT payment_id, rental_id, payment_date, amount FROM payment),
found AS (
  SELECT p.payment_id, count(r.rental_id) AS versions, max(r.last_update) FILTER (r.last_update <= p.payment_date) AS recorded_at
  FROM pays p LEFT JOIN rental r USING (rental_id) GROUP BY p.payment_id)
SELECT DISTINCT p.payment_id, p.rental_id, p.payment_date, p.amount,
  CASE WHEN versions = 0 THEN 'no rental' WHEN recorded_at IS NULL THEN 'not recorded'
    WHEN r.return_date IS NULL THEN 'open' ELSE 'returned' END AS state, recorded_at
FROM pays p JOIN found USING (payment_id) LEFT JOIN rental r ON r.rental_id = p.rental_id AND r.last_update = recorded_at
