SELECT DISTINCT p.payment_id, p.customer_id, p.rental_id FROM payment p
WHERE p.rental_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM rental r WHERE r.rental_id = p.rental_id)
