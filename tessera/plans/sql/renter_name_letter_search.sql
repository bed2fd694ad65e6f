SELECT customer_id, first_name, last_name FROM renter
WHERE last_name[1] = 'M' AND first_name[2] IN ('a', 'A')
