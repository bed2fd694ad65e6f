SELECT customer_id, upper(first_name) AS first_name_upper, upper(last_name) AS last_name_upper
FROM renter WHERE starts_with(last_name, 'M')
