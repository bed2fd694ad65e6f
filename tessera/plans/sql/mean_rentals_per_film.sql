WITH cur AS (
  SELECT * FROM rental
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
per AS (SELECT i.film_id, count(*) AS n
        FROM cur JOIN inventory i ON i.inventory_id = cur.inventory_id GROUP BY i.film_id)
SELECT count(*) AS rented_films, sum(n) AS rentals, sum(n) / count(*) AS mean_rentals_per_film
FROM per
