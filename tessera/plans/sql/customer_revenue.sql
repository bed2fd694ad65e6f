WITH pay AS (SELECT DISTINCT * FROM payment)
SELECT r.customer_id, r.first_name, r.last_name,
       count(p.payment_id) AS payments,
       CAST(sum(p.amount) AS DECIMAL(18,2)) AS total_paid
FROM renter r LEFT JOIN pay p ON p.customer_id = r.customer_id
GROUP BY r.customer_id, r.first_name, r.last_name
ORDER BY payments DESC, r.customer_id
