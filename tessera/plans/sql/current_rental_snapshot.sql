SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update
FROM rental
QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1
