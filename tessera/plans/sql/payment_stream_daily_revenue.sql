WITH pay AS (SELECT DISTINCT * FROM payment)
SELECT CAST(payment_date AS DATE) AS payment_date, count(*) AS payments,
       CAST(sum(amount) AS DECIMAL(18,2)) AS revenue, count(DISTINCT customer_id) AS payers
FROM pay GROUP BY 1
