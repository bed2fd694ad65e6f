WITH cur AS (
  SELECT * FROM rental
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
SELECT r.customer_id, r.first_name, r.last_name FROM renter r
WHERE r.customer_id IN (
  SELECT cur.customer_id
  FROM cur JOIN inventory i ON i.inventory_id = cur.inventory_id
           JOIN film_actor fa ON fa.film_id = i.film_id
           JOIN actor a ON a.actor_id = fa.actor_id
  WHERE a.actor_id = 1)
