WITH cur AS (SELECT DISTINCT rental_id, customer_id, inventory_id FROM rental
  QUALIFY rank() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
rented AS (SELECT DISTINCT customer_id, film_id FROM cur JOIN inventory USING (inventory_id)),
pairs AS (SELECT a.film_id, b.film_id AS companion_film_id, count(*) AS shared_customers
  FROM rented a JOIN rented b ON a.customer_id = b.customer_id AND a.film_id <> b.film_id GROUP BY ALL HAVING count(*) >= 3)
SELECT film_id, row_number() OVER (PARTITION BY film_id ORDER BY shared_customers DESC, companion_film_id)::INT AS rank,
  companion_film_id, shared_customers
FROM pairs QUALIFY rank <= 5
