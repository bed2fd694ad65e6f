SELECT film_id, title, release_year FROM film
WHERE lower(title) LIKE '%dog%' AND release_year < 2005
