SELECT 'category' AS table_name, (SELECT count(*) FROM category) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM category)) AS rows_written,
       (SELECT count(*) FROM (SELECT category_id FROM (SELECT DISTINCT * FROM category) GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys
UNION ALL SELECT 'film', (SELECT count(*) FROM film), (SELECT count(*) FROM (SELECT DISTINCT * FROM film)),
       (SELECT count(*) FROM (SELECT film_id FROM (SELECT DISTINCT * FROM film) GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'film_category', (SELECT count(*) FROM film_category), (SELECT count(*) FROM (SELECT DISTINCT * FROM film_category)),
       (SELECT count(*) FROM (SELECT film_id FROM (SELECT DISTINCT * FROM film_category) GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'actor', (SELECT count(*) FROM actor), (SELECT count(*) FROM (SELECT DISTINCT * FROM actor)),
       (SELECT count(*) FROM (SELECT actor_id FROM (SELECT DISTINCT * FROM actor) GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'film_actor', (SELECT count(*) FROM film_actor), (SELECT count(*) FROM (SELECT DISTINCT * FROM film_actor)),
       (SELECT count(*) FROM (SELECT actor_id FROM (SELECT DISTINCT * FROM film_actor) GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'inventory', (SELECT count(*) FROM inventory), (SELECT count(*) FROM (SELECT DISTINCT * FROM inventory)),
       (SELECT count(*) FROM (SELECT inventory_id FROM (SELECT DISTINCT * FROM inventory) GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'renter', (SELECT count(*) FROM renter), (SELECT count(*) FROM (SELECT DISTINCT * FROM renter)),
       (SELECT count(*) FROM (SELECT customer_id FROM (SELECT DISTINCT * FROM renter) GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'address', (SELECT count(*) FROM address), (SELECT count(*) FROM (SELECT DISTINCT * FROM address)),
       (SELECT count(*) FROM (SELECT address_id FROM (SELECT DISTINCT * FROM address) GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'rental', (SELECT count(*) FROM rental), (SELECT count(*) FROM (SELECT DISTINCT * FROM rental)),
       (SELECT count(*) FROM (SELECT rental_id FROM (SELECT DISTINCT * FROM rental) GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'payment', (SELECT count(*) FROM payment), (SELECT count(*) FROM (SELECT DISTINCT * FROM payment)),
       (SELECT count(*) FROM (SELECT payment_id FROM (SELECT DISTINCT * FROM payment) GROUP BY 1 HAVING count(*) > 1))
