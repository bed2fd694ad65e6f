WITH sales AS (SELECT DISTINCT * FROM houses)
SELECT grade, count(*) AS sales, avg(price) AS mean_price, avg(sqft_living) AS mean_sqft_living,
       avg(sqft_lot) AS mean_sqft_lot, median(CAST(bedrooms AS DOUBLE)) AS median_bedrooms,
       median(bathrooms) AS median_bathrooms, median(floors) AS median_floors
FROM sales GROUP BY grade
