WITH pay AS (SELECT DISTINCT * FROM payment)
SELECT r.store_id, count(*) AS payments, CAST(sum(p.amount) AS DECIMAL(18,2)) AS total_payments
FROM pay p JOIN renter r ON r.customer_id = p.customer_id
GROUP BY r.store_id
