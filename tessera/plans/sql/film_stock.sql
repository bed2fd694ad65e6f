WITH per AS (SELECT f.film_id, f.title, count(i.inventory_id) AS copies
             FROM film f LEFT JOIN inventory i ON i.film_id = f.film_id
             GROUP BY f.film_id, f.title)
SELECT film_id, title, copies, copies = (SELECT min(copies) FROM per) AS is_lowest FROM per
