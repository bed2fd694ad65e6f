WITH cur AS (
  SELECT * FROM rental
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
cats AS (SELECT DISTINCT fc.film_id, fc.category_id, c.name
         FROM film_category fc JOIN category c ON c.category_id = fc.category_id),
counts AS (
  SELECT cur.customer_id, cats.name, count(*) AS n
  FROM cur JOIN inventory i ON i.inventory_id = cur.inventory_id
           JOIN film f ON f.film_id = i.film_id
           JOIN cats ON cats.film_id = f.film_id
  GROUP BY cur.customer_id, cats.name),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, name) AS rk FROM counts)
SELECT customer_id,
       max(CASE WHEN rk = 1 THEN name END) AS category_1,
       max(CASE WHEN rk = 2 THEN name END) AS category_2,
       max(CASE WHEN rk = 3 THEN name END) AS category_3
FROM ranked WHERE rk <= 3 GROUP BY customer_id HAVING count(*) = 3
