WITH cur AS (
  SELECT * FROM rental
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
per AS (SELECT f.film_id, f.title, count(*) AS rentals
        FROM cur JOIN inventory i ON i.inventory_id = cur.inventory_id
                 JOIN film f ON f.film_id = i.film_id
        GROUP BY f.film_id, f.title)
SELECT film_id, title, rentals,
       CASE WHEN rentals > (SELECT avg(rentals) FROM per) THEN 'True' ELSE 'False' END
         AS above_average
FROM per
