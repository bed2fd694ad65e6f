SELECT DISTINCT id, CAST(strptime(date, '%Y%m%dT%H%M%S') AS DATE) AS sale_date, price, bedrooms,
       bathrooms, sqft_living, sqft_lot, floors, waterfront, view, condition, grade, sqft_above,
       sqft_basement, yr_built, yr_renovated, zipcode, lat, long, sqft_living15, sqft_lot15
FROM houses
WHERE regexp_full_match(date, '[0-9]{8}T000000')
  AND try_strptime(date, '%Y%m%dT%H%M%S') IS NOT NULL AND price > 0
