WITH cur AS (
  SELECT * FROM rental
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
pay AS (SELECT DISTINCT * FROM payment),
films AS (
  SELECT cur.customer_id, count(DISTINCT i.film_id) AS distinct_films
  FROM cur JOIN inventory i ON i.inventory_id = cur.inventory_id GROUP BY cur.customer_id),
top AS (SELECT customer_id FROM films ORDER BY distinct_films DESC, customer_id LIMIT 10)
SELECT t.customer_id, avg(CAST(p.amount AS DOUBLE)) AS avg_payment,
       count(p.payment_id) AS paid_rentals
FROM top t LEFT JOIN cur ON cur.customer_id = t.customer_id
           LEFT JOIN pay p ON p.rental_id = cur.rental_id
GROUP BY t.customer_id
