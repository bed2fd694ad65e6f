WITH cur AS (
  SELECT * FROM rental
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
pay AS (SELECT DISTINCT * FROM payment),
r AS (SELECT CAST(rental_date AS DATE) AS d, count(*) AS rentals,
             count(DISTINCT customer_id) AS customers_served
      FROM cur GROUP BY 1),
p AS (SELECT CAST(pay.payment_date AS DATE) AS d, count(*) AS n,
             count(DISTINCT pay.customer_id) AS payers, sum(pay.amount) AS revenue,
             count(CASE WHEN a.country = 'India' THEN 1 END) AS focus
      FROM pay LEFT JOIN renter rr ON rr.customer_id = pay.customer_id
               LEFT JOIN address a ON a.address_id = rr.address_id
      GROUP BY 1),
base AS (
  SELECT coalesce(r.d, p.d) AS d, coalesce(r.rentals, 0) AS rentals,
         coalesce(r.customers_served, 0) AS cs, coalesce(p.n, 0) AS n,
         coalesce(p.payers, 0) AS payers,
         CAST(coalesce(p.revenue, 0) AS DECIMAL(18,2)) AS revenue, coalesce(p.focus, 0) AS focus
  FROM r FULL JOIN p ON p.d = r.d),
w AS (
  SELECT *, CAST(coalesce(lag(revenue) OVER (ORDER BY d), 0) AS DECIMAL(18,2)) AS prev,
         row_number() OVER (ORDER BY d) AS day_id,
         sum(rentals) OVER (ORDER BY d) AS running_rentals,
         sum(revenue) OVER (ORDER BY d) AS running_revenue,
         CAST(revenue * 100 AS HUGEINT) AS rc
  FROM base),
x AS (SELECT *, CAST(prev * 100 AS HUGEINT) AS pc FROM w)
SELECT day_id, d AS daily_date, rentals AS daily_rentals, cs AS customers_served,
       CASE WHEN cs = 0 THEN 0.0 ELSE ((20 * rentals + cs) // (2 * cs)) / 10.0 END
         AS avg_rentals_per_customer,
       running_rentals, revenue AS daily_payment_revenue, prev AS prev_day_payment_revenue,
       CASE WHEN pc = 0 THEN 0.0
            ELSE sign((rc - pc) * pc) * ((2 * abs(rc - pc) * 1000 + abs(pc)) // (2 * abs(pc))) / 10.0
       END AS percentage_change,
       CAST(running_revenue AS DECIMAL(18,2)) AS running_payment_revenue,
       payers AS paying_customers,
       CASE WHEN n = 0 THEN 0.0
            ELSE sign(rc) * ((2 * abs(rc) + n) // (2 * n)) / 100.0 END AS avg_payment_per_customer,
       n AS number_of_payments, focus AS payments_by_focus_customers,
       CASE WHEN n = 0 THEN 0.0 ELSE ((2000 * focus + n) // (2 * n)) / 10.0 END
         AS perc_payments_focus
FROM x
