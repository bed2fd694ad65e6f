SELECT film_id, title FROM film
WHERE lower(title) = 'love' OR lower(title) LIKE 'love %' OR lower(title) LIKE '% love'
   OR lower(title) LIKE '% love %'
