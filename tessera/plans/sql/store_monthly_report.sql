WITH cur AS (
  SELECT * FROM rental
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
loc AS (SELECT cur.*, i.store_id, i.film_id FROM cur JOIN inventory i USING (inventory_id)),
r AS (SELECT store_id, strftime(rental_date, '%Y-%m') AS month, count(*) AS rentals,
             count(DISTINCT customer_id) AS customers_served, sum(rental_rate) AS list_revenue,
             count(*) FILTER (return_date IS NULL) AS open_rentals,
             sum(replacement_cost) FILTER (return_date IS NULL) AS open_cost
      FROM loc LEFT JOIN film USING (film_id) WHERE rental_date IS NOT NULL GROUP BY 1, 2),
p AS (SELECT loc.store_id, strftime(payment_date, '%Y-%m') AS month, count(*) AS payments,
             sum(amount) AS payment_revenue
      FROM (SELECT DISTINCT * FROM payment) pay JOIN loc ON loc.rental_id = pay.rental_id
      WHERE payment_date IS NOT NULL GROUP BY 1, 2),
b AS (SELECT * FROM r FULL JOIN p USING (store_id, month))
SELECT b.store_id, s.city, s.manager, b.month, coalesce(rentals, 0) AS rentals,
       coalesce(customers_served, 0) AS customers_served,
       CAST(coalesce(list_revenue, 0) AS DECIMAL(18,2)) AS list_revenue,
       coalesce(open_rentals, 0) AS open_rentals,
       CAST(coalesce(open_cost, 0) AS DECIMAL(18,2)) AS open_cost, coalesce(payments, 0) AS payments,
       CAST(coalesce(payment_revenue, 0) AS DECIMAL(18,2)) AS payment_revenue
FROM b LEFT JOIN store s ON s.store_id = b.store_id
