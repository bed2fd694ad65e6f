SELECT 'film_category' AS table_name, 'film_id' AS column_name, 'film' AS parent_table, count(*) AS row_count,
  count(*) FILTER (film_id IS NULL) AS null_rows, count(*) FILTER (film_id NOT IN (SELECT film_id FROM film WHERE film_id IS NOT NULL)) AS orphan_rows,
  count(DISTINCT film_id) FILTER (film_id NOT IN (SELECT film_id FROM film WHERE film_id IS NOT NULL)) AS orphan_ids
FROM film_category
UNION ALL
SELECT 'film_category' AS table_name, 'category_id' AS column_name, 'category' AS parent_table, count(*) AS row_count,
  count(*) FILTER (category_id IS NULL) AS null_rows, count(*) FILTER (category_id NOT IN (SELECT category_id FROM category WHERE category_id IS NOT NULL)) AS orphan_rows,
  count(DISTINCT category_id) FILTER (category_id NOT IN (SELECT category_id FROM category WHERE category_id IS NOT NULL)) AS orphan_ids
FROM film_category
UNION ALL
SELECT 'film_actor' AS table_name, 'film_id' AS column_name, 'film' AS parent_table, count(*) AS row_count,
  count(*) FILTER (film_id IS NULL) AS null_rows, count(*) FILTER (film_id NOT IN (SELECT film_id FROM film WHERE film_id IS NOT NULL)) AS orphan_rows,
  count(DISTINCT film_id) FILTER (film_id NOT IN (SELECT film_id FROM film WHERE film_id IS NOT NULL)) AS orphan_ids
FROM film_actor
UNION ALL
SELECT 'film_actor' AS table_name, 'actor_id' AS column_name, 'actor' AS parent_table, count(*) AS row_count,
  count(*) FILTER (actor_id IS NULL) AS null_rows, count(*) FILTER (actor_id NOT IN (SELECT actor_id FROM actor WHERE actor_id IS NOT NULL)) AS orphan_rows,
  count(DISTINCT actor_id) FILTER (actor_id NOT IN (SELECT actor_id FROM actor WHERE actor_id IS NOT NULL)) AS orphan_ids
FROM film_actor
UNION ALL
SELECT 'inventory' AS table_name, 'film_id' AS column_name, 'film' AS parent_table, count(*) AS row_count,
  count(*) FILTER (film_id IS NULL) AS null_rows, count(*) FILTER (film_id NOT IN (SELECT film_id FROM film WHERE film_id IS NOT NULL)) AS orphan_rows,
  count(DISTINCT film_id) FILTER (film_id NOT IN (SELECT film_id FROM film WHERE film_id IS NOT NULL)) AS orphan_ids
FROM inventory
UNION ALL
SELECT 'inventory' AS table_name, 'store_id' AS column_name, 'store' AS parent_table, count(*) AS row_count,
  count(*) FILTER (store_id IS NULL) AS null_rows, count(*) FILTER (store_id NOT IN (SELECT store_id FROM store WHERE store_id IS NOT NULL)) AS orphan_rows,
  count(DISTINCT store_id) FILTER (store_id NOT IN (SELECT store_id FROM store WHERE store_id IS NOT NULL)) AS orphan_ids
FROM inventory
UNION ALL
SELECT 'renter' AS table_name, 'store_id' AS column_name, 'store' AS parent_table, count(*) AS row_count,
  count(*) FILTER (store_id IS NULL) AS null_rows, count(*) FILTER (store_id NOT IN (SELECT store_id FROM store WHERE store_id IS NOT NULL)) AS orphan_rows,
  count(DISTINCT store_id) FILTER (store_id NOT IN (SELECT store_id FROM store WHERE store_id IS NOT NULL)) AS orphan_ids
FROM renter
UNION ALL
SELECT 'renter' AS table_name, 'address_id' AS column_name, 'address' AS parent_table, count(*) AS row_count,
  count(*) FILTER (address_id IS NULL) AS null_rows, count(*) FILTER (address_id NOT IN (SELECT address_id FROM address WHERE address_id IS NOT NULL)) AS orphan_rows,
  count(DISTINCT address_id) FILTER (address_id NOT IN (SELECT address_id FROM address WHERE address_id IS NOT NULL)) AS orphan_ids
FROM renter
UNION ALL
SELECT 'rental' AS table_name, 'inventory_id' AS column_name, 'inventory' AS parent_table, count(*) AS row_count,
  count(*) FILTER (inventory_id IS NULL) AS null_rows, count(*) FILTER (inventory_id NOT IN (SELECT inventory_id FROM inventory WHERE inventory_id IS NOT NULL)) AS orphan_rows,
  count(DISTINCT inventory_id) FILTER (inventory_id NOT IN (SELECT inventory_id FROM inventory WHERE inventory_id IS NOT NULL)) AS orphan_ids
FROM rental
UNION ALL
SELECT 'rental' AS table_name, 'customer_id' AS column_name, 'renter' AS parent_table, count(*) AS row_count,
  count(*) FILTER (customer_id IS NULL) AS null_rows, count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM renter WHERE customer_id IS NOT NULL)) AS orphan_rows,
  count(DISTINCT customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM renter WHERE customer_id IS NOT NULL)) AS orphan_ids
FROM rental
UNION ALL
SELECT 'payment' AS table_name, 'customer_id' AS column_name, 'renter' AS parent_table, count(*) AS row_count,
  count(*) FILTER (customer_id IS NULL) AS null_rows, count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM renter WHERE customer_id IS NOT NULL)) AS orphan_rows,
  count(DISTINCT customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM renter WHERE customer_id IS NOT NULL)) AS orphan_ids
FROM payment
UNION ALL
SELECT 'payment' AS table_name, 'rental_id' AS column_name, 'rental' AS parent_table, count(*) AS row_count,
  count(*) FILTER (rental_id IS NULL) AS null_rows, count(*) FILTER (rental_id NOT IN (SELECT rental_id FROM rental WHERE rental_id IS NOT NULL)) AS orphan_rows,
  count(DISTINCT rental_id) FILTER (rental_id NOT IN (SELECT rental_id FROM rental WHERE rental_id IS NOT NULL)) AS orphan_ids
FROM payment
