WITH cur AS (
  SELECT * FROM rental
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
pay AS (SELECT DISTINCT * FROM payment),
lr AS (SELECT i.store_id, sum(f.rental_rate) AS list_revenue
       FROM cur JOIN inventory i ON i.inventory_id = cur.inventory_id
                JOIN film f ON f.film_id = i.film_id
       GROUP BY i.store_id),
tp AS (SELECT r.store_id, sum(p.amount) AS total_payments
       FROM pay p JOIN renter r ON r.customer_id = p.customer_id GROUP BY r.store_id),
j AS (SELECT coalesce(lr.store_id, tp.store_id) AS store_id,
             CAST(coalesce(lr.list_revenue, 0) AS DECIMAL(18,2)) AS list_revenue,
             CAST(coalesce(tp.total_payments, 0) AS DECIMAL(18,2)) AS total_payments
      FROM lr FULL JOIN tp ON tp.store_id = lr.store_id)
SELECT store_id, list_revenue, total_payments,
       CAST(total_payments - list_revenue AS DECIMAL(18,2)) AS gap,
       total_payments - list_revenue > 0 AS payments_exceed
FROM j
