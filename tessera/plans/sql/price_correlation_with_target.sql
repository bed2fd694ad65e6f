WITH sales AS (SELECT DISTINCT * FROM houses)
SELECT 'bedrooms' AS column_name, CASE WHEN regr_count(price, bedrooms) >= 2 AND regr_sxx(price, bedrooms) * regr_syy(price, bedrooms) > 0 THEN regr_sxy(price, bedrooms) / sqrt(regr_sxx(price, bedrooms) * regr_syy(price, bedrooms)) END AS r FROM sales
UNION ALL
SELECT 'bathrooms' AS column_name, CASE WHEN regr_count(price, bathrooms) >= 2 AND regr_sxx(price, bathrooms) * regr_syy(price, bathrooms) > 0 THEN regr_sxy(price, bathrooms) / sqrt(regr_sxx(price, bathrooms) * regr_syy(price, bathrooms)) END AS r FROM sales
UNION ALL
SELECT 'sqft_living' AS column_name, CASE WHEN regr_count(price, sqft_living) >= 2 AND regr_sxx(price, sqft_living) * regr_syy(price, sqft_living) > 0 THEN regr_sxy(price, sqft_living) / sqrt(regr_sxx(price, sqft_living) * regr_syy(price, sqft_living)) END AS r FROM sales
UNION ALL
SELECT 'sqft_lot' AS column_name, CASE WHEN regr_count(price, sqft_lot) >= 2 AND regr_sxx(price, sqft_lot) * regr_syy(price, sqft_lot) > 0 THEN regr_sxy(price, sqft_lot) / sqrt(regr_sxx(price, sqft_lot) * regr_syy(price, sqft_lot)) END AS r FROM sales
UNION ALL
SELECT 'floors' AS column_name, CASE WHEN regr_count(price, floors) >= 2 AND regr_sxx(price, floors) * regr_syy(price, floors) > 0 THEN regr_sxy(price, floors) / sqrt(regr_sxx(price, floors) * regr_syy(price, floors)) END AS r FROM sales
UNION ALL
SELECT 'waterfront' AS column_name, CASE WHEN regr_count(price, waterfront) >= 2 AND regr_sxx(price, waterfront) * regr_syy(price, waterfront) > 0 THEN regr_sxy(price, waterfront) / sqrt(regr_sxx(price, waterfront) * regr_syy(price, waterfront)) END AS r FROM sales
UNION ALL
SELECT 'view' AS column_name, CASE WHEN regr_count(price, view) >= 2 AND regr_sxx(price, view) * regr_syy(price, view) > 0 THEN regr_sxy(price, view) / sqrt(regr_sxx(price, view) * regr_syy(price, view)) END AS r FROM sales
UNION ALL
SELECT 'condition' AS column_name, CASE WHEN regr_count(price, condition) >= 2 AND regr_sxx(price, condition) * regr_syy(price, condition) > 0 THEN regr_sxy(price, condition) / sqrt(regr_sxx(price, condition) * regr_syy(price, condition)) END AS r FROM sales
UNION ALL
SELECT 'grade' AS column_name, CASE WHEN regr_count(price, grade) >= 2 AND regr_sxx(price, grade) * regr_syy(price, grade) > 0 THEN regr_sxy(price, grade) / sqrt(regr_sxx(price, grade) * regr_syy(price, grade)) END AS r FROM sales
UNION ALL
SELECT 'sqft_above' AS column_name, CASE WHEN regr_count(price, sqft_above) >= 2 AND regr_sxx(price, sqft_above) * regr_syy(price, sqft_above) > 0 THEN regr_sxy(price, sqft_above) / sqrt(regr_sxx(price, sqft_above) * regr_syy(price, sqft_above)) END AS r FROM sales
UNION ALL
SELECT 'sqft_basement' AS column_name, CASE WHEN regr_count(price, sqft_basement) >= 2 AND regr_sxx(price, sqft_basement) * regr_syy(price, sqft_basement) > 0 THEN regr_sxy(price, sqft_basement) / sqrt(regr_sxx(price, sqft_basement) * regr_syy(price, sqft_basement)) END AS r FROM sales
UNION ALL
SELECT 'yr_built' AS column_name, CASE WHEN regr_count(price, yr_built) >= 2 AND regr_sxx(price, yr_built) * regr_syy(price, yr_built) > 0 THEN regr_sxy(price, yr_built) / sqrt(regr_sxx(price, yr_built) * regr_syy(price, yr_built)) END AS r FROM sales
UNION ALL
SELECT 'yr_renovated' AS column_name, CASE WHEN regr_count(price, yr_renovated) >= 2 AND regr_sxx(price, yr_renovated) * regr_syy(price, yr_renovated) > 0 THEN regr_sxy(price, yr_renovated) / sqrt(regr_sxx(price, yr_renovated) * regr_syy(price, yr_renovated)) END AS r FROM sales
UNION ALL
SELECT 'zipcode' AS column_name, CASE WHEN regr_count(price, zipcode) >= 2 AND regr_sxx(price, zipcode) * regr_syy(price, zipcode) > 0 THEN regr_sxy(price, zipcode) / sqrt(regr_sxx(price, zipcode) * regr_syy(price, zipcode)) END AS r FROM sales
UNION ALL
SELECT 'lat' AS column_name, CASE WHEN regr_count(price, lat) >= 2 AND regr_sxx(price, lat) * regr_syy(price, lat) > 0 THEN regr_sxy(price, lat) / sqrt(regr_sxx(price, lat) * regr_syy(price, lat)) END AS r FROM sales
UNION ALL
SELECT 'long' AS column_name, CASE WHEN regr_count(price, long) >= 2 AND regr_sxx(price, long) * regr_syy(price, long) > 0 THEN regr_sxy(price, long) / sqrt(regr_sxx(price, long) * regr_syy(price, long)) END AS r FROM sales
UNION ALL
SELECT 'sqft_living15' AS column_name, CASE WHEN regr_count(price, sqft_living15) >= 2 AND regr_sxx(price, sqft_living15) * regr_syy(price, sqft_living15) > 0 THEN regr_sxy(price, sqft_living15) / sqrt(regr_sxx(price, sqft_living15) * regr_syy(price, sqft_living15)) END AS r FROM sales
UNION ALL
SELECT 'sqft_lot15' AS column_name, CASE WHEN regr_count(price, sqft_lot15) >= 2 AND regr_sxx(price, sqft_lot15) * regr_syy(price, sqft_lot15) > 0 THEN regr_sxy(price, sqft_lot15) / sqrt(regr_sxx(price, sqft_lot15) * regr_syy(price, sqft_lot15)) END AS r FROM sales
