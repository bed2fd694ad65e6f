WITH cur AS (
  SELECT * FROM rental
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
films AS (
  SELECT cur.customer_id, count(DISTINCT i.film_id) AS distinct_films
  FROM cur JOIN inventory i ON i.inventory_id = cur.inventory_id GROUP BY cur.customer_id)
SELECT r.customer_id, coalesce(r.first_name, '') || ' ' || coalesce(r.last_name, '') AS full_name,
       r.email, f.distinct_films
FROM renter r JOIN films f ON f.customer_id = r.customer_id
WHERE f.distinct_films > 10
