WITH cur AS (
  SELECT * FROM rental
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
SELECT i.store_id, count(*) FILTER (WHERE cur.return_date IS NULL) AS open_rentals,
       count(*) FILTER (WHERE cur.return_date IS NOT NULL) AS returned_rentals
FROM cur JOIN inventory i ON i.inventory_id = cur.inventory_id GROUP BY i.store_id
