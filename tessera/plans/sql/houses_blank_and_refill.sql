WITH sales AS (SELECT DISTINCT * FROM houses),
b AS (SELECT * REPLACE (CASE WHEN bedrooms <= 4 THEN bedrooms END AS bedrooms,
                        CASE WHEN bathrooms <= 2 THEN bathrooms END AS bathrooms) FROM sales),
mb AS (SELECT bedrooms AS m FROM b WHERE bedrooms IS NOT NULL GROUP BY 1
       ORDER BY count(*) DESC, bedrooms LIMIT 1),
mt AS (SELECT bathrooms AS m FROM b WHERE bathrooms IS NOT NULL GROUP BY 1
       ORDER BY count(*) DESC, bathrooms LIMIT 1)
SELECT id, date, price, coalesce(bedrooms, (SELECT m FROM mb)) AS bedrooms,
       coalesce(bathrooms, (SELECT m FROM mt)) AS bathrooms, sqft_living, sqft_lot
FROM b
