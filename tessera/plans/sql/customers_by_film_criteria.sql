WITH cur AS (
  SELECT * FROM rental
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
SELECT r.customer_id, r.first_name, r.last_name FROM renter r
WHERE r.customer_id IN (
  SELECT cur.customer_id
  FROM cur JOIN inventory i ON i.inventory_id = cur.inventory_id
           JOIN film f ON f.film_id = i.film_id
           JOIN film_category fc ON fc.film_id = f.film_id
           JOIN category c ON c.category_id = fc.category_id
  WHERE f.replacement_cost > 20 AND c.name IN ('Action', 'Comedy'))
