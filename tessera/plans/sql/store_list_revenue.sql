WITH cur AS (
  SELECT * FROM rental
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
SELECT i.store_id, count(*) AS rentals, CAST(sum(f.rental_rate) AS DECIMAL(18,2)) AS list_revenue
FROM cur JOIN inventory i ON i.inventory_id = cur.inventory_id JOIN film f ON f.film_id = i.film_id
GROUP BY i.store_id
