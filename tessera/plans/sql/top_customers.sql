WITH cur AS (
  SELECT * FROM rental
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
films AS (
  SELECT cur.customer_id, count(DISTINCT i.film_id) AS distinct_films
  FROM cur JOIN inventory i ON i.inventory_id = cur.inventory_id GROUP BY cur.customer_id)
SELECT CAST(row_number() OVER (ORDER BY distinct_films DESC, customer_id) AS INTEGER) AS rank,
       customer_id, distinct_films
FROM films ORDER BY distinct_films DESC, customer_id LIMIT 10
