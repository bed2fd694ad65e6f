SELECT a.actor_id, a.first_name, a.last_name
FROM actor a
WHERE a.actor_id NOT IN (
  SELECT fa.actor_id FROM film_actor fa JOIN film f ON f.film_id = fa.film_id
  WHERE f.rating = 'R')
