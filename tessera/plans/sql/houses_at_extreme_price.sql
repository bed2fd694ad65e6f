WITH sales AS (SELECT DISTINCT * FROM houses)
SELECT 'max' AS extreme, id, date, price FROM sales WHERE price = (SELECT max(price) FROM sales)
UNION ALL
SELECT 'min', id, date, price FROM sales WHERE price = (SELECT min(price) FROM sales)
