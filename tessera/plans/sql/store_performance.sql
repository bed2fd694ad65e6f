WITH cur AS (
  SELECT * FROM rental
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
pay AS (SELECT DISTINCT * FROM payment),
rows_ AS (SELECT i.store_id, f.rental_rate
          FROM inventory i LEFT JOIN cur ON cur.inventory_id = i.inventory_id
                           LEFT JOIN film f ON f.film_id = i.film_id),
s AS (SELECT store_id, count(*) AS total_rentals, avg(CAST(rental_rate AS DOUBLE)) AS avg_rental_rate,
             CAST(sum(rental_rate) AS DECIMAL(18,2)) AS total_revenue
      FROM rows_ GROUP BY store_id),
pm AS (SELECT r.store_id, avg(CAST(p.amount AS DOUBLE)) AS avg_payment_amount
       FROM pay p JOIN renter r ON r.customer_id = p.customer_id GROUP BY r.store_id)
SELECT s.store_id, s.total_rentals, s.avg_rental_rate, s.total_revenue, pm.avg_payment_amount
FROM s LEFT JOIN pm ON pm.store_id = s.store_id
