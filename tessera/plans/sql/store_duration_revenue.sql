WITH cur AS (
  SELECT * FROM rental
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
pay AS (SELECT DISTINCT * FROM payment)
SELECT i.store_id,
       avg(epoch_us(cur.return_date) - epoch_us(cur.rental_date)) / 1000000.0
         AS avg_duration_seconds,
       CAST(sum(p.amount) AS DECIMAL(18,2)) AS total_revenue
FROM inventory i LEFT JOIN cur ON cur.inventory_id = i.inventory_id
                 LEFT JOIN pay p ON p.rental_id = cur.rental_id
GROUP BY i.store_id
