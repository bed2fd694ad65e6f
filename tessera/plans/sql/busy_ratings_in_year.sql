WITH cur AS (
  SELECT * FROM rental
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
SELECT f.rating, count(*) AS rentals
FROM cur JOIN inventory i ON i.inventory_id = cur.inventory_id JOIN film f ON f.film_id = i.film_id
WHERE year(cur.rental_date) = 2022 AND f.rating IS NOT NULL
GROUP BY f.rating HAVING count(*) > 50
