WITH pairs AS (
  SELECT DISTINCT c.name AS category, f.film_id, f.rental_duration
  FROM film_category fc JOIN category c ON c.category_id = fc.category_id
                        JOIN film f ON f.film_id = fc.film_id
  WHERE f.rating IN ('G', 'PG'))
SELECT category,
       ((2 * 100 * sum(rental_duration) + count(*)) // (2 * count(*))) / 100.0 AS avg_rental_duration,
       count(*) AS films
FROM pairs GROUP BY category HAVING avg(rental_duration) > 5
