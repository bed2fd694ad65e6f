WITH cur AS (SELECT DISTINCT rental_id, inventory_id, rental_date FROM rental
  QUALIFY rank() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
ends AS (SELECT unnest(generate_series(date_trunc('week', min(rental_date)), max(rental_date) + INTERVAL 98 DAY, INTERVAL 7 DAY)) AS window_end FROM cur),
counts AS (SELECT window_end, title, count(*) AS rentals
  FROM cur JOIN inventory USING (inventory_id) JOIN film USING (film_id)
  JOIN ends ON rental_date > window_end - INTERVAL 90 DAY AND rental_date <= window_end GROUP BY ALL)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY rentals DESC, title)::INT AS rank, title, rentals
FROM counts QUALIFY rank <= 10
