WITH known AS (
  SELECT rental_id, arg_max(rental_date, last_update)::DATE AS rental_day, arg_max(customer_id, last_update) AS customer_id, 0 AS after
  FROM rental WHERE last_update < TIMESTAMP '2024-12-01' GROUP BY rental_id
  UNION ALL
  SELECT rental_id, arg_max(rental_date, last_update)::DATE, arg_max(customer_id, last_update), 1 FROM rental GROUP BY rental_id)
SELECT rental_day, count(*) FILTER (after = 0) AS rentals_before, count(*) FILTER (after = 1) AS rentals_after,
  count(DISTINCT customer_id) FILTER (after = 0) AS customers_before, count(DISTINCT customer_id) FILTER (after = 1) AS customers_after
FROM known GROUP BY rental_day HAVING rentals_before <> rentals_after OR customers_before <> customers_after
