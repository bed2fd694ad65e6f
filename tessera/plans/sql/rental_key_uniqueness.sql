SELECT rental_id, count(*) AS row_count,
       count(DISTINCT (rental_id, rental_date, inventory_id, customer_id, return_date, staff_id,
                       last_update)) AS distinct_rows
FROM rental GROUP BY rental_id HAVING count(*) > 1
ORDER BY row_count DESC, rental_id
