WITH cur AS (
  SELECT * FROM rental
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
SELECT customer_id,
       avg(epoch_us(return_date) - epoch_us(rental_date)) / 1000000.0 AS avg_duration_seconds,
       count(*) AS returned_rentals
FROM cur WHERE return_date IS NOT NULL GROUP BY customer_id
