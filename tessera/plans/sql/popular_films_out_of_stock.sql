WITH cur AS (
  SELECT * FROM rental
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
per AS (SELECT f.film_id, f.title, count(*) AS rentals
        FROM cur JOIN inventory i ON i.inventory_id = cur.inventory_id
                 JOIN film f ON f.film_id = i.film_id
        GROUP BY f.film_id, f.title),
out_copies AS (SELECT DISTINCT inventory_id FROM cur WHERE return_date IS NULL)
SELECT p.film_id, p.title, p.rentals FROM per p
WHERE p.rentals > (SELECT avg(rentals) FROM per)
  AND NOT EXISTS (SELECT 1 FROM inventory i WHERE i.film_id = p.film_id
                  AND i.inventory_id NOT IN (SELECT inventory_id FROM out_copies))
