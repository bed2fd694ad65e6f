WITH cur AS (
  SELECT * FROM rental
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
SELECT i.store_id, CAST(sum(f.replacement_cost) AS DECIMAL(18,2)) AS total_replacement_cost
FROM inventory i LEFT JOIN cur ON cur.inventory_id = i.inventory_id
                 JOIN film f ON f.film_id = i.film_id
WHERE cur.return_date IS NULL
GROUP BY i.store_id
