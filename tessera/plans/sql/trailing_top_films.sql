WITH cur AS (
  SELECT * FROM rental
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
per AS (SELECT f.title, count(*) AS rentals
        FROM cur JOIN inventory i ON i.inventory_id = cur.inventory_id
                 JOIN film f ON f.film_id = i.film_id
        WHERE cur.rental_date > TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 90 DAY
        GROUP BY f.title)
SELECT CAST(row_number() OVER (ORDER BY rentals DESC, title) AS INTEGER) AS rank, title, rentals
FROM per ORDER BY rentals DESC, title LIMIT 10
