WITH cur AS (
  SELECT * FROM rental
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
pay AS (SELECT DISTINCT * FROM payment),
cats AS (SELECT DISTINCT fc.film_id, c.name
         FROM film_category fc JOIN category c ON c.category_id = fc.category_id),
facts AS (SELECT cur.rental_id, f.film_id, f.title
          FROM cur JOIN inventory i ON i.inventory_id = cur.inventory_id
                   JOIN film f ON f.film_id = i.film_id),
per AS (SELECT film_id, title, count(DISTINCT rental_id) AS rentals FROM facts
        GROUP BY film_id, title),
rev AS (SELECT facts.film_id, sum(p.amount) AS revenue
        FROM facts JOIN pay p ON p.rental_id = facts.rental_id GROUP BY facts.film_id),
ranked AS (
  SELECT cats.name AS category, per.film_id, per.title, per.rentals,
         CAST(coalesce(rev.revenue, 0) AS DECIMAL(18,2)) AS revenue,
         row_number() OVER (PARTITION BY cats.name ORDER BY per.rentals DESC, per.film_id) AS rk
  FROM per JOIN cats ON cats.film_id = per.film_id LEFT JOIN rev ON rev.film_id = per.film_id)
SELECT category, CAST(rk AS INTEGER) AS rank, film_id, title, rentals, revenue
FROM ranked WHERE rk <= 5
