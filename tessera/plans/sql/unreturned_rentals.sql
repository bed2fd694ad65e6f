WITH cur AS (
  SELECT * FROM rental
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
SELECT cur.rental_id, cur.inventory_id, i.film_id, i.store_id, cur.customer_id, cur.rental_date
FROM cur JOIN inventory i ON i.inventory_id = cur.inventory_id
WHERE cur.return_date IS NULL
