WITH cur AS (
  SELECT * FROM rental
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
pay AS (SELECT DISTINCT * FROM payment)
SELECT r.customer_id, r.first_name, r.last_name, CAST(sum(p.amount) AS DECIMAL(18,2)) AS revenue
FROM renter r JOIN cur ON cur.customer_id = r.customer_id
              JOIN pay p ON p.rental_id = cur.rental_id
GROUP BY r.customer_id, r.first_name, r.last_name
HAVING sum(p.amount) > 100
