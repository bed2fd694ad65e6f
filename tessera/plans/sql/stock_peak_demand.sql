WITH cur AS (SELECT DISTINCT rental_id, inventory_id, rental_date, return_date FROM rental
  QUALIFY rank() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
periods AS (SELECT store_id, film_id, rental_date AS a, coalesce(return_date, TIMESTAMP '9999-01-01') AS b
  FROM cur JOIN inventory USING (inventory_id) WHERE return_date IS NULL OR return_date > rental_date),
-- a peak is first reached at the start of some rental
starts AS (SELECT s.store_id, s.film_id, s.a AS since, count(*) AS n
  FROM (SELECT DISTINCT store_id, film_id, a FROM periods) s
  JOIN periods p ON p.store_id = s.store_id AND p.film_id = s.film_id AND p.a <= s.a AND s.a < p.b GROUP BY s.store_id, s.film_id, s.a),
peaks AS (SELECT store_id, film_id, n, min(since) AS since FROM starts GROUP BY store_id, film_id, n
  QUALIFY rank() OVER (PARTITION BY store_id, film_id ORDER BY n DESC) = 1)
SELECT i.store_id, i.film_id, count(*) AS copies, coalesce(any_value(n), 0) AS peak_out, any_value(since) AS peak_since
FROM inventory i LEFT JOIN peaks p ON p.store_id = i.store_id AND p.film_id = i.film_id GROUP BY i.store_id, i.film_id
