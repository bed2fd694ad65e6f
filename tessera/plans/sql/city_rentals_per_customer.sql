WITH cur AS (
  SELECT * FROM rental
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
SELECT a.city, count(DISTINCT cur.rental_id) AS rentals,
       count(DISTINCT cur.customer_id) AS customers,
       count(DISTINCT cur.rental_id) // count(DISTINCT cur.customer_id) AS rentals_per_customer
FROM cur LEFT JOIN renter r ON r.customer_id = cur.customer_id
         LEFT JOIN address a ON a.address_id = r.address_id
GROUP BY a.city
