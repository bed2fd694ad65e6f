WITH cur AS (SELECT DISTINCT rental_id, customer_id, rental_date FROM rental
  QUALIFY rank() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
firsts AS (SELECT customer_id, min(rental_date) AS first FROM cur GROUP BY customer_id),
sizes AS (SELECT date_trunc('month', first) AS cohort, count(*) AS n FROM firsts GROUP BY ALL)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, date_trunc('month', rental_date))::INT AS months_later,
  any_value(n) AS cohort_customers, count(DISTINCT customer_id) AS active_customers,
  count(DISTINCT customer_id) / any_value(n) * 100 AS retention_percent
FROM cur JOIN firsts USING (customer_id) JOIN sizes ON cohort = date_trunc('month', first) GROUP BY ALL
