WITH cur AS (
  SELECT * FROM rental
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
cats AS (SELECT DISTINCT fc.film_id, c.name
         FROM film_category fc JOIN category c ON c.category_id = fc.category_id),
per AS (SELECT cats.name AS category, count(*) AS rentals
        FROM cur JOIN inventory i ON i.inventory_id = cur.inventory_id
                 JOIN cats ON cats.film_id = i.film_id
        GROUP BY cats.name)
SELECT CAST(row_number() OVER (ORDER BY rentals DESC, category) AS INTEGER) AS rank, category,
       rentals
FROM per ORDER BY rentals DESC, category LIMIT 5
