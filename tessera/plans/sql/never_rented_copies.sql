SELECT i.inventory_id, i.film_id, i.store_id, f.title
FROM inventory i LEFT JOIN film f ON f.film_id = i.film_id
WHERE NOT EXISTS (SELECT 1 FROM rental r WHERE r.inventory_id = i.inventory_id)
