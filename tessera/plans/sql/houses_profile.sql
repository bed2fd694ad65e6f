WITH c AS (
  SELECT count(*) AS rows_, count(id) AS id, count(date) AS date, count(price) AS price,
         count(bedrooms) AS bedrooms, count(bathrooms) AS bathrooms,
         count(sqft_living) AS sqft_living, count(sqft_lot) AS sqft_lot, count(floors) AS floors,
         count(waterfront) AS waterfront, count(view) AS view, count(condition) AS condition,
         count(grade) AS grade, count(sqft_above) AS sqft_above,
         count(sqft_basement) AS sqft_basement, count(yr_built) AS yr_built,
         count(yr_renovated) AS yr_renovated, count(zipcode) AS zipcode, count(lat) AS lat,
         count(long) AS long, count(sqft_living15) AS sqft_living15,
         count(sqft_lot15) AS sqft_lot15
  FROM houses),
u AS (UNPIVOT c ON COLUMNS(* EXCLUDE (rows_)) INTO NAME column_name VALUE non_null)
SELECT column_name,
       CASE WHEN column_name = 'date' THEN 'string'
            WHEN column_name IN ('price', 'bathrooms', 'floors', 'lat', 'long') THEN 'double'
            ELSE 'bigint' END AS data_type,
       non_null, rows_ AS rows
FROM u
