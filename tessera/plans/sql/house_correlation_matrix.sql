WITH sales AS (SELECT DISTINCT * FROM houses)
SELECT 'price' AS left_column, 'price' AS right_column, CASE WHEN regr_count(price, price) >= 2 AND regr_sxx(price, price) * regr_syy(price, price) > 0 THEN regr_sxy(price, price) / sqrt(regr_sxx(price, price) * regr_syy(price, price)) END AS r FROM sales
UNION ALL
SELECT 'price' AS left_column, 'bedrooms' AS right_column, CASE WHEN regr_count(price, bedrooms) >= 2 AND regr_sxx(price, bedrooms) * regr_syy(price, bedrooms) > 0 THEN regr_sxy(price, bedrooms) / sqrt(regr_sxx(price, bedrooms) * regr_syy(price, bedrooms)) END AS r FROM sales
UNION ALL
SELECT 'price' AS left_column, 'bathrooms' AS right_column, CASE WHEN regr_count(price, bathrooms) >= 2 AND regr_sxx(price, bathrooms) * regr_syy(price, bathrooms) > 0 THEN regr_sxy(price, bathrooms) / sqrt(regr_sxx(price, bathrooms) * regr_syy(price, bathrooms)) END AS r FROM sales
UNION ALL
SELECT 'price' AS left_column, 'sqft_living' AS right_column, CASE WHEN regr_count(price, sqft_living) >= 2 AND regr_sxx(price, sqft_living) * regr_syy(price, sqft_living) > 0 THEN regr_sxy(price, sqft_living) / sqrt(regr_sxx(price, sqft_living) * regr_syy(price, sqft_living)) END AS r FROM sales
UNION ALL
SELECT 'price' AS left_column, 'sqft_lot' AS right_column, CASE WHEN regr_count(price, sqft_lot) >= 2 AND regr_sxx(price, sqft_lot) * regr_syy(price, sqft_lot) > 0 THEN regr_sxy(price, sqft_lot) / sqrt(regr_sxx(price, sqft_lot) * regr_syy(price, sqft_lot)) END AS r FROM sales
UNION ALL
SELECT 'price' AS left_column, 'floors' AS right_column, CASE WHEN regr_count(price, floors) >= 2 AND regr_sxx(price, floors) * regr_syy(price, floors) > 0 THEN regr_sxy(price, floors) / sqrt(regr_sxx(price, floors) * regr_syy(price, floors)) END AS r FROM sales
UNION ALL
SELECT 'price' AS left_column, 'waterfront' AS right_column, CASE WHEN regr_count(price, waterfront) >= 2 AND regr_sxx(price, waterfront) * regr_syy(price, waterfront) > 0 THEN regr_sxy(price, waterfront) / sqrt(regr_sxx(price, waterfront) * regr_syy(price, waterfront)) END AS r FROM sales
UNION ALL
SELECT 'price' AS left_column, 'view' AS right_column, CASE WHEN regr_count(price, view) >= 2 AND regr_sxx(price, view) * regr_syy(price, view) > 0 THEN regr_sxy(price, view) / sqrt(regr_sxx(price, view) * regr_syy(price, view)) END AS r FROM sales
UNION ALL
SELECT 'price' AS left_column, 'condition' AS right_column, CASE WHEN regr_count(price, condition) >= 2 AND regr_sxx(price, condition) * regr_syy(price, condition) > 0 THEN regr_sxy(price, condition) / sqrt(regr_sxx(price, condition) * regr_syy(price, condition)) END AS r FROM sales
UNION ALL
SELECT 'price' AS left_column, 'grade' AS right_column, CASE WHEN regr_count(price, grade) >= 2 AND regr_sxx(price, grade) * regr_syy(price, grade) > 0 THEN regr_sxy(price, grade) / sqrt(regr_sxx(price, grade) * regr_syy(price, grade)) END AS r FROM sales
UNION ALL
SELECT 'price' AS left_column, 'sqft_above' AS right_column, CASE WHEN regr_count(price, sqft_above) >= 2 AND regr_sxx(price, sqft_above) * regr_syy(price, sqft_above) > 0 THEN regr_sxy(price, sqft_above) / sqrt(regr_sxx(price, sqft_above) * regr_syy(price, sqft_above)) END AS r FROM sales
UNION ALL
SELECT 'price' AS left_column, 'sqft_basement' AS right_column, CASE WHEN regr_count(price, sqft_basement) >= 2 AND regr_sxx(price, sqft_basement) * regr_syy(price, sqft_basement) > 0 THEN regr_sxy(price, sqft_basement) / sqrt(regr_sxx(price, sqft_basement) * regr_syy(price, sqft_basement)) END AS r FROM sales
UNION ALL
SELECT 'price' AS left_column, 'yr_built' AS right_column, CASE WHEN regr_count(price, yr_built) >= 2 AND regr_sxx(price, yr_built) * regr_syy(price, yr_built) > 0 THEN regr_sxy(price, yr_built) / sqrt(regr_sxx(price, yr_built) * regr_syy(price, yr_built)) END AS r FROM sales
UNION ALL
SELECT 'price' AS left_column, 'yr_renovated' AS right_column, CASE WHEN regr_count(price, yr_renovated) >= 2 AND regr_sxx(price, yr_renovated) * regr_syy(price, yr_renovated) > 0 THEN regr_sxy(price, yr_renovated) / sqrt(regr_sxx(price, yr_renovated) * regr_syy(price, yr_renovated)) END AS r FROM sales
UNION ALL
SELECT 'price' AS left_column, 'zipcode' AS right_column, CASE WHEN regr_count(price, zipcode) >= 2 AND regr_sxx(price, zipcode) * regr_syy(price, zipcode) > 0 THEN regr_sxy(price, zipcode) / sqrt(regr_sxx(price, zipcode) * regr_syy(price, zipcode)) END AS r FROM sales
UNION ALL
SELECT 'price' AS left_column, 'lat' AS right_column, CASE WHEN regr_count(price, lat) >= 2 AND regr_sxx(price, lat) * regr_syy(price, lat) > 0 THEN regr_sxy(price, lat) / sqrt(regr_sxx(price, lat) * regr_syy(price, lat)) END AS r FROM sales
UNION ALL
SELECT 'price' AS left_column, 'long' AS right_column, CASE WHEN regr_count(price, long) >= 2 AND regr_sxx(price, long) * regr_syy(price, long) > 0 THEN regr_sxy(price, long) / sqrt(regr_sxx(price, long) * regr_syy(price, long)) END AS r FROM sales
UNION ALL
SELECT 'price' AS left_column, 'sqft_living15' AS right_column, CASE WHEN regr_count(price, sqft_living15) >= 2 AND regr_sxx(price, sqft_living15) * regr_syy(price, sqft_living15) > 0 THEN regr_sxy(price, sqft_living15) / sqrt(regr_sxx(price, sqft_living15) * regr_syy(price, sqft_living15)) END AS r FROM sales
UNION ALL
SELECT 'price' AS left_column, 'sqft_lot15' AS right_column, CASE WHEN regr_count(price, sqft_lot15) >= 2 AND regr_sxx(price, sqft_lot15) * regr_syy(price, sqft_lot15) > 0 THEN regr_sxy(price, sqft_lot15) / sqrt(regr_sxx(price, sqft_lot15) * regr_syy(price, sqft_lot15)) END AS r FROM sales
UNION ALL
SELECT 'bedrooms' AS left_column, 'price' AS right_column, CASE WHEN regr_count(bedrooms, price) >= 2 AND regr_sxx(bedrooms, price) * regr_syy(bedrooms, price) > 0 THEN regr_sxy(bedrooms, price) / sqrt(regr_sxx(bedrooms, price) * regr_syy(bedrooms, price)) END AS r FROM sales
UNION ALL
SELECT 'bedrooms' AS left_column, 'bedrooms' AS right_column, CASE WHEN regr_count(bedrooms, bedrooms) >= 2 AND regr_sxx(bedrooms, bedrooms) * regr_syy(bedrooms, bedrooms) > 0 THEN regr_sxy(bedrooms, bedrooms) / sqrt(regr_sxx(bedrooms, bedrooms) * regr_syy(bedrooms, bedrooms)) END AS r FROM sales
UNION ALL
SELECT 'bedrooms' AS left_column, 'bathrooms' AS right_column, CASE WHEN regr_count(bedrooms, bathrooms) >= 2 AND regr_sxx(bedrooms, bathrooms) * regr_syy(bedrooms, bathrooms) > 0 THEN regr_sxy(bedrooms, bathrooms) / sqrt(regr_sxx(bedrooms, bathrooms) * regr_syy(bedrooms, bathrooms)) END AS r FROM sales
UNION ALL
SELECT 'bedrooms' AS left_column, 'sqft_living' AS right_column, CASE WHEN regr_count(bedrooms, sqft_living) >= 2 AND regr_sxx(bedrooms, sqft_living) * regr_syy(bedrooms, sqft_living) > 0 THEN regr_sxy(bedrooms, sqft_living) / sqrt(regr_sxx(bedrooms, sqft_living) * regr_syy(bedrooms, sqft_living)) END AS r FROM sales
UNION ALL
SELECT 'bedrooms' AS left_column, 'sqft_lot' AS right_column, CASE WHEN regr_count(bedrooms, sqft_lot) >= 2 AND regr_sxx(bedrooms, sqft_lot) * regr_syy(bedrooms, sqft_lot) > 0 THEN regr_sxy(bedrooms, sqft_lot) / sqrt(regr_sxx(bedrooms, sqft_lot) * regr_syy(bedrooms, sqft_lot)) END AS r FROM sales
UNION ALL
SELECT 'bedrooms' AS left_column, 'floors' AS right_column, CASE WHEN regr_count(bedrooms, floors) >= 2 AND regr_sxx(bedrooms, floors) * regr_syy(bedrooms, floors) > 0 THEN regr_sxy(bedrooms, floors) / sqrt(regr_sxx(bedrooms, floors) * regr_syy(bedrooms, floors)) END AS r FROM sales
UNION ALL
SELECT 'bedrooms' AS left_column, 'waterfront' AS right_column, CASE WHEN regr_count(bedrooms, waterfront) >= 2 AND regr_sxx(bedrooms, waterfront) * regr_syy(bedrooms, waterfront) > 0 THEN regr_sxy(bedrooms, waterfront) / sqrt(regr_sxx(bedrooms, waterfront) * regr_syy(bedrooms, waterfront)) END AS r FROM sales
UNION ALL
SELECT 'bedrooms' AS left_column, 'view' AS right_column, CASE WHEN regr_count(bedrooms, view) >= 2 AND regr_sxx(bedrooms, view) * regr_syy(bedrooms, view) > 0 THEN regr_sxy(bedrooms, view) / sqrt(regr_sxx(bedrooms, view) * regr_syy(bedrooms, view)) END AS r FROM sales
UNION ALL
SELECT 'bedrooms' AS left_column, 'condition' AS right_column, CASE WHEN regr_count(bedrooms, condition) >= 2 AND regr_sxx(bedrooms, condition) * regr_syy(bedrooms, condition) > 0 THEN regr_sxy(bedrooms, condition) / sqrt(regr_sxx(bedrooms, condition) * regr_syy(bedrooms, condition)) END AS r FROM sales
UNION ALL
SELECT 'bedrooms' AS left_column, 'grade' AS right_column, CASE WHEN regr_count(bedrooms, grade) >= 2 AND regr_sxx(bedrooms, grade) * regr_syy(bedrooms, grade) > 0 THEN regr_sxy(bedrooms, grade) / sqrt(regr_sxx(bedrooms, grade) * regr_syy(bedrooms, grade)) END AS r FROM sales
UNION ALL
SELECT 'bedrooms' AS left_column, 'sqft_above' AS right_column, CASE WHEN regr_count(bedrooms, sqft_above) >= 2 AND regr_sxx(bedrooms, sqft_above) * regr_syy(bedrooms, sqft_above) > 0 THEN regr_sxy(bedrooms, sqft_above) / sqrt(regr_sxx(bedrooms, sqft_above) * regr_syy(bedrooms, sqft_above)) END AS r FROM sales
UNION ALL
SELECT 'bedrooms' AS left_column, 'sqft_basement' AS right_column, CASE WHEN regr_count(bedrooms, sqft_basement) >= 2 AND regr_sxx(bedrooms, sqft_basement) * regr_syy(bedrooms, sqft_basement) > 0 THEN regr_sxy(bedrooms, sqft_basement) / sqrt(regr_sxx(bedrooms, sqft_basement) * regr_syy(bedrooms, sqft_basement)) END AS r FROM sales
UNION ALL
SELECT 'bedrooms' AS left_column, 'yr_built' AS right_column, CASE WHEN regr_count(bedrooms, yr_built) >= 2 AND regr_sxx(bedrooms, yr_built) * regr_syy(bedrooms, yr_built) > 0 THEN regr_sxy(bedrooms, yr_built) / sqrt(regr_sxx(bedrooms, yr_built) * regr_syy(bedrooms, yr_built)) END AS r FROM sales
UNION ALL
SELECT 'bedrooms' AS left_column, 'yr_renovated' AS right_column, CASE WHEN regr_count(bedrooms, yr_renovated) >= 2 AND regr_sxx(bedrooms, yr_renovated) * regr_syy(bedrooms, yr_renovated) > 0 THEN regr_sxy(bedrooms, yr_renovated) / sqrt(regr_sxx(bedrooms, yr_renovated) * regr_syy(bedrooms, yr_renovated)) END AS r FROM sales
UNION ALL
SELECT 'bedrooms' AS left_column, 'zipcode' AS right_column, CASE WHEN regr_count(bedrooms, zipcode) >= 2 AND regr_sxx(bedrooms, zipcode) * regr_syy(bedrooms, zipcode) > 0 THEN regr_sxy(bedrooms, zipcode) / sqrt(regr_sxx(bedrooms, zipcode) * regr_syy(bedrooms, zipcode)) END AS r FROM sales
UNION ALL
SELECT 'bedrooms' AS left_column, 'lat' AS right_column, CASE WHEN regr_count(bedrooms, lat) >= 2 AND regr_sxx(bedrooms, lat) * regr_syy(bedrooms, lat) > 0 THEN regr_sxy(bedrooms, lat) / sqrt(regr_sxx(bedrooms, lat) * regr_syy(bedrooms, lat)) END AS r FROM sales
UNION ALL
SELECT 'bedrooms' AS left_column, 'long' AS right_column, CASE WHEN regr_count(bedrooms, long) >= 2 AND regr_sxx(bedrooms, long) * regr_syy(bedrooms, long) > 0 THEN regr_sxy(bedrooms, long) / sqrt(regr_sxx(bedrooms, long) * regr_syy(bedrooms, long)) END AS r FROM sales
UNION ALL
SELECT 'bedrooms' AS left_column, 'sqft_living15' AS right_column, CASE WHEN regr_count(bedrooms, sqft_living15) >= 2 AND regr_sxx(bedrooms, sqft_living15) * regr_syy(bedrooms, sqft_living15) > 0 THEN regr_sxy(bedrooms, sqft_living15) / sqrt(regr_sxx(bedrooms, sqft_living15) * regr_syy(bedrooms, sqft_living15)) END AS r FROM sales
UNION ALL
SELECT 'bedrooms' AS left_column, 'sqft_lot15' AS right_column, CASE WHEN regr_count(bedrooms, sqft_lot15) >= 2 AND regr_sxx(bedrooms, sqft_lot15) * regr_syy(bedrooms, sqft_lot15) > 0 THEN regr_sxy(bedrooms, sqft_lot15) / sqrt(regr_sxx(bedrooms, sqft_lot15) * regr_syy(bedrooms, sqft_lot15)) END AS r FROM sales
UNION ALL
SELECT 'bathrooms' AS left_column, 'price' AS right_column, CASE WHEN regr_count(bathrooms, price) >= 2 AND regr_sxx(bathrooms, price) * regr_syy(bathrooms, price) > 0 THEN regr_sxy(bathrooms, price) / sqrt(regr_sxx(bathrooms, price) * regr_syy(bathrooms, price)) END AS r FROM sales
UNION ALL
SELECT 'bathrooms' AS left_column, 'bedrooms' AS right_column, CASE WHEN regr_count(bathrooms, bedrooms) >= 2 AND regr_sxx(bathrooms, bedrooms) * regr_syy(bathrooms, bedrooms) > 0 THEN regr_sxy(bathrooms, bedrooms) / sqrt(regr_sxx(bathrooms, bedrooms) * regr_syy(bathrooms, bedrooms)) END AS r FROM sales
UNION ALL
SELECT 'bathrooms' AS left_column, 'bathrooms' AS right_column, CASE WHEN regr_count(bathrooms, bathrooms) >= 2 AND regr_sxx(bathrooms, bathrooms) * regr_syy(bathrooms, bathrooms) > 0 THEN regr_sxy(bathrooms, bathrooms) / sqrt(regr_sxx(bathrooms, bathrooms) * regr_syy(bathrooms, bathrooms)) END AS r FROM sales
UNION ALL
SELECT 'bathrooms' AS left_column, 'sqft_living' AS right_column, CASE WHEN regr_count(bathrooms, sqft_living) >= 2 AND regr_sxx(bathrooms, sqft_living) * regr_syy(bathrooms, sqft_living) > 0 THEN regr_sxy(bathrooms, sqft_living) / sqrt(regr_sxx(bathrooms, sqft_living) * regr_syy(bathrooms, sqft_living)) END AS r FROM sales
UNION ALL
SELECT 'bathrooms' AS left_column, 'sqft_lot' AS right_column, CASE WHEN regr_count(bathrooms, sqft_lot) >= 2 AND regr_sxx(bathrooms, sqft_lot) * regr_syy(bathrooms, sqft_lot) > 0 THEN regr_sxy(bathrooms, sqft_lot) / sqrt(regr_sxx(bathrooms, sqft_lot) * regr_syy(bathrooms, sqft_lot)) END AS r FROM sales
UNION ALL
SELECT 'bathrooms' AS left_column, 'floors' AS right_column, CASE WHEN regr_count(bathrooms, floors) >= 2 AND regr_sxx(bathrooms, floors) * regr_syy(bathrooms, floors) > 0 THEN regr_sxy(bathrooms, floors) / sqrt(regr_sxx(bathrooms, floors) * regr_syy(bathrooms, floors)) END AS r FROM sales
UNION ALL
SELECT 'bathrooms' AS left_column, 'waterfront' AS right_column, CASE WHEN regr_count(bathrooms, waterfront) >= 2 AND regr_sxx(bathrooms, waterfront) * regr_syy(bathrooms, waterfront) > 0 THEN regr_sxy(bathrooms, waterfront) / sqrt(regr_sxx(bathrooms, waterfront) * regr_syy(bathrooms, waterfront)) END AS r FROM sales
UNION ALL
SELECT 'bathrooms' AS left_column, 'view' AS right_column, CASE WHEN regr_count(bathrooms, view) >= 2 AND regr_sxx(bathrooms, view) * regr_syy(bathrooms, view) > 0 THEN regr_sxy(bathrooms, view) / sqrt(regr_sxx(bathrooms, view) * regr_syy(bathrooms, view)) END AS r FROM sales
UNION ALL
SELECT 'bathrooms' AS left_column, 'condition' AS right_column, CASE WHEN regr_count(bathrooms, condition) >= 2 AND regr_sxx(bathrooms, condition) * regr_syy(bathrooms, condition) > 0 THEN regr_sxy(bathrooms, condition) / sqrt(regr_sxx(bathrooms, condition) * regr_syy(bathrooms, condition)) END AS r FROM sales
UNION ALL
SELECT 'bathrooms' AS left_column, 'grade' AS right_column, CASE WHEN regr_count(bathrooms, grade) >= 2 AND regr_sxx(bathrooms, grade) * regr_syy(bathrooms, grade) > 0 THEN regr_sxy(bathrooms, grade) / sqrt(regr_sxx(bathrooms, grade) * regr_syy(bathrooms, grade)) END AS r FROM sales
UNION ALL
SELECT 'bathrooms' AS left_column, 'sqft_above' AS right_column, CASE WHEN regr_count(bathrooms, sqft_above) >= 2 AND regr_sxx(bathrooms, sqft_above) * regr_syy(bathrooms, sqft_above) > 0 THEN regr_sxy(bathrooms, sqft_above) / sqrt(regr_sxx(bathrooms, sqft_above) * regr_syy(bathrooms, sqft_above)) END AS r FROM sales
UNION ALL
SELECT 'bathrooms' AS left_column, 'sqft_basement' AS right_column, CASE WHEN regr_count(bathrooms, sqft_basement) >= 2 AND regr_sxx(bathrooms, sqft_basement) * regr_syy(bathrooms, sqft_basement) > 0 THEN regr_sxy(bathrooms, sqft_basement) / sqrt(regr_sxx(bathrooms, sqft_basement) * regr_syy(bathrooms, sqft_basement)) END AS r FROM sales
UNION ALL
SELECT 'bathrooms' AS left_column, 'yr_built' AS right_column, CASE WHEN regr_count(bathrooms, yr_built) >= 2 AND regr_sxx(bathrooms, yr_built) * regr_syy(bathrooms, yr_built) > 0 THEN regr_sxy(bathrooms, yr_built) / sqrt(regr_sxx(bathrooms, yr_built) * regr_syy(bathrooms, yr_built)) END AS r FROM sales
UNION ALL
SELECT 'bathrooms' AS left_column, 'yr_renovated' AS right_column, CASE WHEN regr_count(bathrooms, yr_renovated) >= 2 AND regr_sxx(bathrooms, yr_renovated) * regr_syy(bathrooms, yr_renovated) > 0 THEN regr_sxy(bathrooms, yr_renovated) / sqrt(regr_sxx(bathrooms, yr_renovated) * regr_syy(bathrooms, yr_renovated)) END AS r FROM sales
UNION ALL
SELECT 'bathrooms' AS left_column, 'zipcode' AS right_column, CASE WHEN regr_count(bathrooms, zipcode) >= 2 AND regr_sxx(bathrooms, zipcode) * regr_syy(bathrooms, zipcode) > 0 THEN regr_sxy(bathrooms, zipcode) / sqrt(regr_sxx(bathrooms, zipcode) * regr_syy(bathrooms, zipcode)) END AS r FROM sales
UNION ALL
SELECT 'bathrooms' AS left_column, 'lat' AS right_column, CASE WHEN regr_count(bathrooms, lat) >= 2 AND regr_sxx(bathrooms, lat) * regr_syy(bathrooms, lat) > 0 THEN regr_sxy(bathrooms, lat) / sqrt(regr_sxx(bathrooms, lat) * regr_syy(bathrooms, lat)) END AS r FROM sales
UNION ALL
SELECT 'bathrooms' AS left_column, 'long' AS right_column, CASE WHEN regr_count(bathrooms, long) >= 2 AND regr_sxx(bathrooms, long) * regr_syy(bathrooms, long) > 0 THEN regr_sxy(bathrooms, long) / sqrt(regr_sxx(bathrooms, long) * regr_syy(bathrooms, long)) END AS r FROM sales
UNION ALL
SELECT 'bathrooms' AS left_column, 'sqft_living15' AS right_column, CASE WHEN regr_count(bathrooms, sqft_living15) >= 2 AND regr_sxx(bathrooms, sqft_living15) * regr_syy(bathrooms, sqft_living15) > 0 THEN regr_sxy(bathrooms, sqft_living15) / sqrt(regr_sxx(bathrooms, sqft_living15) * regr_syy(bathrooms, sqft_living15)) END AS r FROM sales
UNION ALL
SELECT 'bathrooms' AS left_column, 'sqft_lot15' AS right_column, CASE WHEN regr_count(bathrooms, sqft_lot15) >= 2 AND regr_sxx(bathrooms, sqft_lot15) * regr_syy(bathrooms, sqft_lot15) > 0 THEN regr_sxy(bathrooms, sqft_lot15) / sqrt(regr_sxx(bathrooms, sqft_lot15) * regr_syy(bathrooms, sqft_lot15)) END AS r FROM sales
UNION ALL
SELECT 'sqft_living' AS left_column, 'price' AS right_column, CASE WHEN regr_count(sqft_living, price) >= 2 AND regr_sxx(sqft_living, price) * regr_syy(sqft_living, price) > 0 THEN regr_sxy(sqft_living, price) / sqrt(regr_sxx(sqft_living, price) * regr_syy(sqft_living, price)) END AS r FROM sales
UNION ALL
SELECT 'sqft_living' AS left_column, 'bedrooms' AS right_column, CASE WHEN regr_count(sqft_living, bedrooms) >= 2 AND regr_sxx(sqft_living, bedrooms) * regr_syy(sqft_living, bedrooms) > 0 THEN regr_sxy(sqft_living, bedrooms) / sqrt(regr_sxx(sqft_living, bedrooms) * regr_syy(sqft_living, bedrooms)) END AS r FROM sales
UNION ALL
SELECT 'sqft_living' AS left_column, 'bathrooms' AS right_column, CASE WHEN regr_count(sqft_living, bathrooms) >= 2 AND regr_sxx(sqft_living, bathrooms) * regr_syy(sqft_living, bathrooms) > 0 THEN regr_sxy(sqft_living, bathrooms) / sqrt(regr_sxx(sqft_living, bathrooms) * regr_syy(sqft_living, bathrooms)) END AS r FROM sales
UNION ALL
SELECT 'sqft_living' AS left_column, 'sqft_living' AS right_column, CASE WHEN regr_count(sqft_living, sqft_living) >= 2 AND regr_sxx(sqft_living, sqft_living) * regr_syy(sqft_living, sqft_living) > 0 THEN regr_sxy(sqft_living, sqft_living) / sqrt(regr_sxx(sqft_living, sqft_living) * regr_syy(sqft_living, sqft_living)) END AS r FROM sales
UNION ALL
SELECT 'sqft_living' AS left_column, 'sqft_lot' AS right_column, CASE WHEN regr_count(sqft_living, sqft_lot) >= 2 AND regr_sxx(sqft_living, sqft_lot) * regr_syy(sqft_living, sqft_lot) > 0 THEN regr_sxy(sqft_living, sqft_lot) / sqrt(regr_sxx(sqft_living, sqft_lot) * regr_syy(sqft_living, sqft_lot)) END AS r FROM sales
UNION ALL
SELECT 'sqft_living' AS left_column, 'floors' AS right_column, CASE WHEN regr_count(sqft_living, floors) >= 2 AND regr_sxx(sqft_living, floors) * regr_syy(sqft_living, floors) > 0 THEN regr_sxy(sqft_living, floors) / sqrt(regr_sxx(sqft_living, floors) * regr_syy(sqft_living, floors)) END AS r FROM sales
UNION ALL
SELECT 'sqft_living' AS left_column, 'waterfront' AS right_column, CASE WHEN regr_count(sqft_living, waterfront) >= 2 AND regr_sxx(sqft_living, waterfront) * regr_syy(sqft_living, waterfront) > 0 THEN regr_sxy(sqft_living, waterfront) / sqrt(regr_sxx(sqft_living, waterfront) * regr_syy(sqft_living, waterfront)) END AS r FROM sales
UNION ALL
SELECT 'sqft_living' AS left_column, 'view' AS right_column, CASE WHEN regr_count(sqft_living, view) >= 2 AND regr_sxx(sqft_living, view) * regr_syy(sqft_living, view) > 0 THEN regr_sxy(sqft_living, view) / sqrt(regr_sxx(sqft_living, view) * regr_syy(sqft_living, view)) END AS r FROM sales
UNION ALL
SELECT 'sqft_living' AS left_column, 'condition' AS right_column, CASE WHEN regr_count(sqft_living, condition) >= 2 AND regr_sxx(sqft_living, condition) * regr_syy(sqft_living, condition) > 0 THEN regr_sxy(sqft_living, condition) / sqrt(regr_sxx(sqft_living, condition) * regr_syy(sqft_living, condition)) END AS r FROM sales
UNION ALL
SELECT 'sqft_living' AS left_column, 'grade' AS right_column, CASE WHEN regr_count(sqft_living, grade) >= 2 AND regr_sxx(sqft_living, grade) * regr_syy(sqft_living, grade) > 0 THEN regr_sxy(sqft_living, grade) / sqrt(regr_sxx(sqft_living, grade) * regr_syy(sqft_living, grade)) END AS r FROM sales
UNION ALL
SELECT 'sqft_living' AS left_column, 'sqft_above' AS right_column, CASE WHEN regr_count(sqft_living, sqft_above) >= 2 AND regr_sxx(sqft_living, sqft_above) * regr_syy(sqft_living, sqft_above) > 0 THEN regr_sxy(sqft_living, sqft_above) / sqrt(regr_sxx(sqft_living, sqft_above) * regr_syy(sqft_living, sqft_above)) END AS r FROM sales
UNION ALL
SELECT 'sqft_living' AS left_column, 'sqft_basement' AS right_column, CASE WHEN regr_count(sqft_living, sqft_basement) >= 2 AND regr_sxx(sqft_living, sqft_basement) * regr_syy(sqft_living, sqft_basement) > 0 THEN regr_sxy(sqft_living, sqft_basement) / sqrt(regr_sxx(sqft_living, sqft_basement) * regr_syy(sqft_living, sqft_basement)) END AS r FROM sales
UNION ALL
SELECT 'sqft_living' AS left_column, 'yr_built' AS right_column, CASE WHEN regr_count(sqft_living, yr_built) >= 2 AND regr_sxx(sqft_living, yr_built) * regr_syy(sqft_living, yr_built) > 0 THEN regr_sxy(sqft_living, yr_built) / sqrt(regr_sxx(sqft_living, yr_built) * regr_syy(sqft_living, yr_built)) END AS r FROM sales
UNION ALL
SELECT 'sqft_living' AS left_column, 'yr_renovated' AS right_column, CASE WHEN regr_count(sqft_living, yr_renovated) >= 2 AND regr_sxx(sqft_living, yr_renovated) * regr_syy(sqft_living, yr_renovated) > 0 THEN regr_sxy(sqft_living, yr_renovated) / sqrt(regr_sxx(sqft_living, yr_renovated) * regr_syy(sqft_living, yr_renovated)) END AS r FROM sales
UNION ALL
SELECT 'sqft_living' AS left_column, 'zipcode' AS right_column, CASE WHEN regr_count(sqft_living, zipcode) >= 2 AND regr_sxx(sqft_living, zipcode) * regr_syy(sqft_living, zipcode) > 0 THEN regr_sxy(sqft_living, zipcode) / sqrt(regr_sxx(sqft_living, zipcode) * regr_syy(sqft_living, zipcode)) END AS r FROM sales
UNION ALL
SELECT 'sqft_living' AS left_column, 'lat' AS right_column, CASE WHEN regr_count(sqft_living, lat) >= 2 AND regr_sxx(sqft_living, lat) * regr_syy(sqft_living, lat) > 0 THEN regr_sxy(sqft_living, lat) / sqrt(regr_sxx(sqft_living, lat) * regr_syy(sqft_living, lat)) END AS r FROM sales
UNION ALL
SELECT 'sqft_living' AS left_column, 'long' AS right_column, CASE WHEN regr_count(sqft_living, long) >= 2 AND regr_sxx(sqft_living, long) * regr_syy(sqft_living, long) > 0 THEN regr_sxy(sqft_living, long) / sqrt(regr_sxx(sqft_living, long) * regr_syy(sqft_living, long)) END AS r FROM sales
UNION ALL
SELECT 'sqft_living' AS left_column, 'sqft_living15' AS right_column, CASE WHEN regr_count(sqft_living, sqft_living15) >= 2 AND regr_sxx(sqft_living, sqft_living15) * regr_syy(sqft_living, sqft_living15) > 0 THEN regr_sxy(sqft_living, sqft_living15) / sqrt(regr_sxx(sqft_living, sqft_living15) * regr_syy(sqft_living, sqft_living15)) END AS r FROM sales
UNION ALL
SELECT 'sqft_living' AS left_column, 'sqft_lot15' AS right_column, CASE WHEN regr_count(sqft_living, sqft_lot15) >= 2 AND regr_sxx(sqft_living, sqft_lot15) * regr_syy(sqft_living, sqft_lot15) > 0 THEN regr_sxy(sqft_living, sqft_lot15) / sqrt(regr_sxx(sqft_living, sqft_lot15) * regr_syy(sqft_living, sqft_lot15)) END AS r FROM sales
UNION ALL
SELECT 'sqft_lot' AS left_column, 'price' AS right_column, CASE WHEN regr_count(sqft_lot, price) >= 2 AND regr_sxx(sqft_lot, price) * regr_syy(sqft_lot, price) > 0 THEN regr_sxy(sqft_lot, price) / sqrt(regr_sxx(sqft_lot, price) * regr_syy(sqft_lot, price)) END AS r FROM sales
UNION ALL
SELECT 'sqft_lot' AS left_column, 'bedrooms' AS right_column, CASE WHEN regr_count(sqft_lot, bedrooms) >= 2 AND regr_sxx(sqft_lot, bedrooms) * regr_syy(sqft_lot, bedrooms) > 0 THEN regr_sxy(sqft_lot, bedrooms) / sqrt(regr_sxx(sqft_lot, bedrooms) * regr_syy(sqft_lot, bedrooms)) END AS r FROM sales
UNION ALL
SELECT 'sqft_lot' AS left_column, 'bathrooms' AS right_column, CASE WHEN regr_count(sqft_lot, bathrooms) >= 2 AND regr_sxx(sqft_lot, bathrooms) * regr_syy(sqft_lot, bathrooms) > 0 THEN regr_sxy(sqft_lot, bathrooms) / sqrt(regr_sxx(sqft_lot, bathrooms) * regr_syy(sqft_lot, bathrooms)) END AS r FROM sales
UNION ALL
SELECT 'sqft_lot' AS left_column, 'sqft_living' AS right_column, CASE WHEN regr_count(sqft_lot, sqft_living) >= 2 AND regr_sxx(sqft_lot, sqft_living) * regr_syy(sqft_lot, sqft_living) > 0 THEN regr_sxy(sqft_lot, sqft_living) / sqrt(regr_sxx(sqft_lot, sqft_living) * regr_syy(sqft_lot, sqft_living)) END AS r FROM sales
UNION ALL
SELECT 'sqft_lot' AS left_column, 'sqft_lot' AS right_column, CASE WHEN regr_count(sqft_lot, sqft_lot) >= 2 AND regr_sxx(sqft_lot, sqft_lot) * regr_syy(sqft_lot, sqft_lot) > 0 THEN regr_sxy(sqft_lot, sqft_lot) / sqrt(regr_sxx(sqft_lot, sqft_lot) * regr_syy(sqft_lot, sqft_lot)) END AS r FROM sales
UNION ALL
SELECT 'sqft_lot' AS left_column, 'floors' AS right_column, CASE WHEN regr_count(sqft_lot, floors) >= 2 AND regr_sxx(sqft_lot, floors) * regr_syy(sqft_lot, floors) > 0 THEN regr_sxy(sqft_lot, floors) / sqrt(regr_sxx(sqft_lot, floors) * regr_syy(sqft_lot, floors)) END AS r FROM sales
UNION ALL
SELECT 'sqft_lot' AS left_column, 'waterfront' AS right_column, CASE WHEN regr_count(sqft_lot, waterfront) >= 2 AND regr_sxx(sqft_lot, waterfront) * regr_syy(sqft_lot, waterfront) > 0 THEN regr_sxy(sqft_lot, waterfront) / sqrt(regr_sxx(sqft_lot, waterfront) * regr_syy(sqft_lot, waterfront)) END AS r FROM sales
UNION ALL
SELECT 'sqft_lot' AS left_column, 'view' AS right_column, CASE WHEN regr_count(sqft_lot, view) >= 2 AND regr_sxx(sqft_lot, view) * regr_syy(sqft_lot, view) > 0 THEN regr_sxy(sqft_lot, view) / sqrt(regr_sxx(sqft_lot, view) * regr_syy(sqft_lot, view)) END AS r FROM sales
UNION ALL
SELECT 'sqft_lot' AS left_column, 'condition' AS right_column, CASE WHEN regr_count(sqft_lot, condition) >= 2 AND regr_sxx(sqft_lot, condition) * regr_syy(sqft_lot, condition) > 0 THEN regr_sxy(sqft_lot, condition) / sqrt(regr_sxx(sqft_lot, condition) * regr_syy(sqft_lot, condition)) END AS r FROM sales
UNION ALL
SELECT 'sqft_lot' AS left_column, 'grade' AS right_column, CASE WHEN regr_count(sqft_lot, grade) >= 2 AND regr_sxx(sqft_lot, grade) * regr_syy(sqft_lot, grade) > 0 THEN regr_sxy(sqft_lot, grade) / sqrt(regr_sxx(sqft_lot, grade) * regr_syy(sqft_lot, grade)) END AS r FROM sales
UNION ALL
SELECT 'sqft_lot' AS left_column, 'sqft_above' AS right_column, CASE WHEN regr_count(sqft_lot, sqft_above) >= 2 AND regr_sxx(sqft_lot, sqft_above) * regr_syy(sqft_lot, sqft_above) > 0 THEN regr_sxy(sqft_lot, sqft_above) / sqrt(regr_sxx(sqft_lot, sqft_above) * regr_syy(sqft_lot, sqft_above)) END AS r FROM sales
UNION ALL
SELECT 'sqft_lot' AS left_column, 'sqft_basement' AS right_column, CASE WHEN regr_count(sqft_lot, sqft_basement) >= 2 AND regr_sxx(sqft_lot, sqft_basement) * regr_syy(sqft_lot, sqft_basement) > 0 THEN regr_sxy(sqft_lot, sqft_basement) / sqrt(regr_sxx(sqft_lot, sqft_basement) * regr_syy(sqft_lot, sqft_basement)) END AS r FROM sales
UNION ALL
SELECT 'sqft_lot' AS left_column, 'yr_built' AS right_column, CASE WHEN regr_count(sqft_lot, yr_built) >= 2 AND regr_sxx(sqft_lot, yr_built) * regr_syy(sqft_lot, yr_built) > 0 THEN regr_sxy(sqft_lot, yr_built) / sqrt(regr_sxx(sqft_lot, yr_built) * regr_syy(sqft_lot, yr_built)) END AS r FROM sales
UNION ALL
SELECT 'sqft_lot' AS left_column, 'yr_renovated' AS right_column, CASE WHEN regr_count(sqft_lot, yr_renovated) >= 2 AND regr_sxx(sqft_lot, yr_renovated) * regr_syy(sqft_lot, yr_renovated) > 0 THEN regr_sxy(sqft_lot, yr_renovated) / sqrt(regr_sxx(sqft_lot, yr_renovated) * regr_syy(sqft_lot, yr_renovated)) END AS r FROM sales
UNION ALL
SELECT 'sqft_lot' AS left_column, 'zipcode' AS right_column, CASE WHEN regr_count(sqft_lot, zipcode) >= 2 AND regr_sxx(sqft_lot, zipcode) * regr_syy(sqft_lot, zipcode) > 0 THEN regr_sxy(sqft_lot, zipcode) / sqrt(regr_sxx(sqft_lot, zipcode) * regr_syy(sqft_lot, zipcode)) END AS r FROM sales
UNION ALL
SELECT 'sqft_lot' AS left_column, 'lat' AS right_column, CASE WHEN regr_count(sqft_lot, lat) >= 2 AND regr_sxx(sqft_lot, lat) * regr_syy(sqft_lot, lat) > 0 THEN regr_sxy(sqft_lot, lat) / sqrt(regr_sxx(sqft_lot, lat) * regr_syy(sqft_lot, lat)) END AS r FROM sales
UNION ALL
SELECT 'sqft_lot' AS left_column, 'long' AS right_column, CASE WHEN regr_count(sqft_lot, long) >= 2 AND regr_sxx(sqft_lot, long) * regr_syy(sqft_lot, long) > 0 THEN regr_sxy(sqft_lot, long) / sqrt(regr_sxx(sqft_lot, long) * regr_syy(sqft_lot, long)) END AS r FROM sales
UNION ALL
SELECT 'sqft_lot' AS left_column, 'sqft_living15' AS right_column, CASE WHEN regr_count(sqft_lot, sqft_living15) >= 2 AND regr_sxx(sqft_lot, sqft_living15) * regr_syy(sqft_lot, sqft_living15) > 0 THEN regr_sxy(sqft_lot, sqft_living15) / sqrt(regr_sxx(sqft_lot, sqft_living15) * regr_syy(sqft_lot, sqft_living15)) END AS r FROM sales
UNION ALL
SELECT 'sqft_lot' AS left_column, 'sqft_lot15' AS right_column, CASE WHEN regr_count(sqft_lot, sqft_lot15) >= 2 AND regr_sxx(sqft_lot, sqft_lot15) * regr_syy(sqft_lot, sqft_lot15) > 0 THEN regr_sxy(sqft_lot, sqft_lot15) / sqrt(regr_sxx(sqft_lot, sqft_lot15) * regr_syy(sqft_lot, sqft_lot15)) END AS r FROM sales
UNION ALL
SELECT 'floors' AS left_column, 'price' AS right_column, CASE WHEN regr_count(floors, price) >= 2 AND regr_sxx(floors, price) * regr_syy(floors, price) > 0 THEN regr_sxy(floors, price) / sqrt(regr_sxx(floors, price) * regr_syy(floors, price)) END AS r FROM sales
UNION ALL
SELECT 'floors' AS left_column, 'bedrooms' AS right_column, CASE WHEN regr_count(floors, bedrooms) >= 2 AND regr_sxx(floors, bedrooms) * regr_syy(floors, bedrooms) > 0 THEN regr_sxy(floors, bedrooms) / sqrt(regr_sxx(floors, bedrooms) * regr_syy(floors, bedrooms)) END AS r FROM sales
UNION ALL
SELECT 'floors' AS left_column, 'bathrooms' AS right_column, CASE WHEN regr_count(floors, bathrooms) >= 2 AND regr_sxx(floors, bathrooms) * regr_syy(floors, bathrooms) > 0 THEN regr_sxy(floors, bathrooms) / sqrt(regr_sxx(floors, bathrooms) * regr_syy(floors, bathrooms)) END AS r FROM sales
UNION ALL
SELECT 'floors' AS left_column, 'sqft_living' AS right_column, CASE WHEN regr_count(floors, sqft_living) >= 2 AND regr_sxx(floors, sqft_living) * regr_syy(floors, sqft_living) > 0 THEN regr_sxy(floors, sqft_living) / sqrt(regr_sxx(floors, sqft_living) * regr_syy(floors, sqft_living)) END AS r FROM sales
UNION ALL
SELECT 'floors' AS left_column, 'sqft_lot' AS right_column, CASE WHEN regr_count(floors, sqft_lot) >= 2 AND regr_sxx(floors, sqft_lot) * regr_syy(floors, sqft_lot) > 0 THEN regr_sxy(floors, sqft_lot) / sqrt(regr_sxx(floors, sqft_lot) * regr_syy(floors, sqft_lot)) END AS r FROM sales
UNION ALL
SELECT 'floors' AS left_column, 'floors' AS right_column, CASE WHEN regr_count(floors, floors) >= 2 AND regr_sxx(floors, floors) * regr_syy(floors, floors) > 0 THEN regr_sxy(floors, floors) / sqrt(regr_sxx(floors, floors) * regr_syy(floors, floors)) END AS r FROM sales
UNION ALL
SELECT 'floors' AS left_column, 'waterfront' AS right_column, CASE WHEN regr_count(floors, waterfront) >= 2 AND regr_sxx(floors, waterfront) * regr_syy(floors, waterfront) > 0 THEN regr_sxy(floors, waterfront) / sqrt(regr_sxx(floors, waterfront) * regr_syy(floors, waterfront)) END AS r FROM sales
UNION ALL
SELECT 'floors' AS left_column, 'view' AS right_column, CASE WHEN regr_count(floors, view) >= 2 AND regr_sxx(floors, view) * regr_syy(floors, view) > 0 THEN regr_sxy(floors, view) / sqrt(regr_sxx(floors, view) * regr_syy(floors, view)) END AS r FROM sales
UNION ALL
SELECT 'floors' AS left_column, 'condition' AS right_column, CASE WHEN regr_count(floors, condition) >= 2 AND regr_sxx(floors, condition) * regr_syy(floors, condition) > 0 THEN regr_sxy(floors, condition) / sqrt(regr_sxx(floors, condition) * regr_syy(floors, condition)) END AS r FROM sales
UNION ALL
SELECT 'floors' AS left_column, 'grade' AS right_column, CASE WHEN regr_count(floors, grade) >= 2 AND regr_sxx(floors, grade) * regr_syy(floors, grade) > 0 THEN regr_sxy(floors, grade) / sqrt(regr_sxx(floors, grade) * regr_syy(floors, grade)) END AS r FROM sales
UNION ALL
SELECT 'floors' AS left_column, 'sqft_above' AS right_column, CASE WHEN regr_count(floors, sqft_above) >= 2 AND regr_sxx(floors, sqft_above) * regr_syy(floors, sqft_above) > 0 THEN regr_sxy(floors, sqft_above) / sqrt(regr_sxx(floors, sqft_above) * regr_syy(floors, sqft_above)) END AS r FROM sales
UNION ALL
SELECT 'floors' AS left_column, 'sqft_basement' AS right_column, CASE WHEN regr_count(floors, sqft_basement) >= 2 AND regr_sxx(floors, sqft_basement) * regr_syy(floors, sqft_basement) > 0 THEN regr_sxy(floors, sqft_basement) / sqrt(regr_sxx(floors, sqft_basement) * regr_syy(floors, sqft_basement)) END AS r FROM sales
UNION ALL
SELECT 'floors' AS left_column, 'yr_built' AS right_column, CASE WHEN regr_count(floors, yr_built) >= 2 AND regr_sxx(floors, yr_built) * regr_syy(floors, yr_built) > 0 THEN regr_sxy(floors, yr_built) / sqrt(regr_sxx(floors, yr_built) * regr_syy(floors, yr_built)) END AS r FROM sales
UNION ALL
SELECT 'floors' AS left_column, 'yr_renovated' AS right_column, CASE WHEN regr_count(floors, yr_renovated) >= 2 AND regr_sxx(floors, yr_renovated) * regr_syy(floors, yr_renovated) > 0 THEN regr_sxy(floors, yr_renovated) / sqrt(regr_sxx(floors, yr_renovated) * regr_syy(floors, yr_renovated)) END AS r FROM sales
UNION ALL
SELECT 'floors' AS left_column, 'zipcode' AS right_column, CASE WHEN regr_count(floors, zipcode) >= 2 AND regr_sxx(floors, zipcode) * regr_syy(floors, zipcode) > 0 THEN regr_sxy(floors, zipcode) / sqrt(regr_sxx(floors, zipcode) * regr_syy(floors, zipcode)) END AS r FROM sales
UNION ALL
SELECT 'floors' AS left_column, 'lat' AS right_column, CASE WHEN regr_count(floors, lat) >= 2 AND regr_sxx(floors, lat) * regr_syy(floors, lat) > 0 THEN regr_sxy(floors, lat) / sqrt(regr_sxx(floors, lat) * regr_syy(floors, lat)) END AS r FROM sales
UNION ALL
SELECT 'floors' AS left_column, 'long' AS right_column, CASE WHEN regr_count(floors, long) >= 2 AND regr_sxx(floors, long) * regr_syy(floors, long) > 0 THEN regr_sxy(floors, long) / sqrt(regr_sxx(floors, long) * regr_syy(floors, long)) END AS r FROM sales
UNION ALL
SELECT 'floors' AS left_column, 'sqft_living15' AS right_column, CASE WHEN regr_count(floors, sqft_living15) >= 2 AND regr_sxx(floors, sqft_living15) * regr_syy(floors, sqft_living15) > 0 THEN regr_sxy(floors, sqft_living15) / sqrt(regr_sxx(floors, sqft_living15) * regr_syy(floors, sqft_living15)) END AS r FROM sales
UNION ALL
SELECT 'floors' AS left_column, 'sqft_lot15' AS right_column, CASE WHEN regr_count(floors, sqft_lot15) >= 2 AND regr_sxx(floors, sqft_lot15) * regr_syy(floors, sqft_lot15) > 0 THEN regr_sxy(floors, sqft_lot15) / sqrt(regr_sxx(floors, sqft_lot15) * regr_syy(floors, sqft_lot15)) END AS r FROM sales
UNION ALL
SELECT 'waterfront' AS left_column, 'price' AS right_column, CASE WHEN regr_count(waterfront, price) >= 2 AND regr_sxx(waterfront, price) * regr_syy(waterfront, price) > 0 THEN regr_sxy(waterfront, price) / sqrt(regr_sxx(waterfront, price) * regr_syy(waterfront, price)) END AS r FROM sales
UNION ALL
SELECT 'waterfront' AS left_column, 'bedrooms' AS right_column, CASE WHEN regr_count(waterfront, bedrooms) >= 2 AND regr_sxx(waterfront, bedrooms) * regr_syy(waterfront, bedrooms) > 0 THEN regr_sxy(waterfront, bedrooms) / sqrt(regr_sxx(waterfront, bedrooms) * regr_syy(waterfront, bedrooms)) END AS r FROM sales
UNION ALL
SELECT 'waterfront' AS left_column, 'bathrooms' AS right_column, CASE WHEN regr_count(waterfront, bathrooms) >= 2 AND regr_sxx(waterfront, bathrooms) * regr_syy(waterfront, bathrooms) > 0 THEN regr_sxy(waterfront, bathrooms) / sqrt(regr_sxx(waterfront, bathrooms) * regr_syy(waterfront, bathrooms)) END AS r FROM sales
UNION ALL
SELECT 'waterfront' AS left_column, 'sqft_living' AS right_column, CASE WHEN regr_count(waterfront, sqft_living) >= 2 AND regr_sxx(waterfront, sqft_living) * regr_syy(waterfront, sqft_living) > 0 THEN regr_sxy(waterfront, sqft_living) / sqrt(regr_sxx(waterfront, sqft_living) * regr_syy(waterfront, sqft_living)) END AS r FROM sales
UNION ALL
SELECT 'waterfront' AS left_column, 'sqft_lot' AS right_column, CASE WHEN regr_count(waterfront, sqft_lot) >= 2 AND regr_sxx(waterfront, sqft_lot) * regr_syy(waterfront, sqft_lot) > 0 THEN regr_sxy(waterfront, sqft_lot) / sqrt(regr_sxx(waterfront, sqft_lot) * regr_syy(waterfront, sqft_lot)) END AS r FROM sales
UNION ALL
SELECT 'waterfront' AS left_column, 'floors' AS right_column, CASE WHEN regr_count(waterfront, floors) >= 2 AND regr_sxx(waterfront, floors) * regr_syy(waterfront, floors) > 0 THEN regr_sxy(waterfront, floors) / sqrt(regr_sxx(waterfront, floors) * regr_syy(waterfront, floors)) END AS r FROM sales
UNION ALL
SELECT 'waterfront' AS left_column, 'waterfront' AS right_column, CASE WHEN regr_count(waterfront, waterfront) >= 2 AND regr_sxx(waterfront, waterfront) * regr_syy(waterfront, waterfront) > 0 THEN regr_sxy(waterfront, waterfront) / sqrt(regr_sxx(waterfront, waterfront) * regr_syy(waterfront, waterfront)) END AS r FROM sales
UNION ALL
SELECT 'waterfront' AS left_column, 'view' AS right_column, CASE WHEN regr_count(waterfront, view) >= 2 AND regr_sxx(waterfront, view) * regr_syy(waterfront, view) > 0 THEN regr_sxy(waterfront, view) / sqrt(regr_sxx(waterfront, view) * regr_syy(waterfront, view)) END AS r FROM sales
UNION ALL
SELECT 'waterfront' AS left_column, 'condition' AS right_column, CASE WHEN regr_count(waterfront, condition) >= 2 AND regr_sxx(waterfront, condition) * regr_syy(waterfront, condition) > 0 THEN regr_sxy(waterfront, condition) / sqrt(regr_sxx(waterfront, condition) * regr_syy(waterfront, condition)) END AS r FROM sales
UNION ALL
SELECT 'waterfront' AS left_column, 'grade' AS right_column, CASE WHEN regr_count(waterfront, grade) >= 2 AND regr_sxx(waterfront, grade) * regr_syy(waterfront, grade) > 0 THEN regr_sxy(waterfront, grade) / sqrt(regr_sxx(waterfront, grade) * regr_syy(waterfront, grade)) END AS r FROM sales
UNION ALL
SELECT 'waterfront' AS left_column, 'sqft_above' AS right_column, CASE WHEN regr_count(waterfront, sqft_above) >= 2 AND regr_sxx(waterfront, sqft_above) * regr_syy(waterfront, sqft_above) > 0 THEN regr_sxy(waterfront, sqft_above) / sqrt(regr_sxx(waterfront, sqft_above) * regr_syy(waterfront, sqft_above)) END AS r FROM sales
UNION ALL
SELECT 'waterfront' AS left_column, 'sqft_basement' AS right_column, CASE WHEN regr_count(waterfront, sqft_basement) >= 2 AND regr_sxx(waterfront, sqft_basement) * regr_syy(waterfront, sqft_basement) > 0 THEN regr_sxy(waterfront, sqft_basement) / sqrt(regr_sxx(waterfront, sqft_basement) * regr_syy(waterfront, sqft_basement)) END AS r FROM sales
UNION ALL
SELECT 'waterfront' AS left_column, 'yr_built' AS right_column, CASE WHEN regr_count(waterfront, yr_built) >= 2 AND regr_sxx(waterfront, yr_built) * regr_syy(waterfront, yr_built) > 0 THEN regr_sxy(waterfront, yr_built) / sqrt(regr_sxx(waterfront, yr_built) * regr_syy(waterfront, yr_built)) END AS r FROM sales
UNION ALL
SELECT 'waterfront' AS left_column, 'yr_renovated' AS right_column, CASE WHEN regr_count(waterfront, yr_renovated) >= 2 AND regr_sxx(waterfront, yr_renovated) * regr_syy(waterfront, yr_renovated) > 0 THEN regr_sxy(waterfront, yr_renovated) / sqrt(regr_sxx(waterfront, yr_renovated) * regr_syy(waterfront, yr_renovated)) END AS r FROM sales
UNION ALL
SELECT 'waterfront' AS left_column, 'zipcode' AS right_column, CASE WHEN regr_count(waterfront, zipcode) >= 2 AND regr_sxx(waterfront, zipcode) * regr_syy(waterfront, zipcode) > 0 THEN regr_sxy(waterfront, zipcode) / sqrt(regr_sxx(waterfront, zipcode) * regr_syy(waterfront, zipcode)) END AS r FROM sales
UNION ALL
SELECT 'waterfront' AS left_column, 'lat' AS right_column, CASE WHEN regr_count(waterfront, lat) >= 2 AND regr_sxx(waterfront, lat) * regr_syy(waterfront, lat) > 0 THEN regr_sxy(waterfront, lat) / sqrt(regr_sxx(waterfront, lat) * regr_syy(waterfront, lat)) END AS r FROM sales
UNION ALL
SELECT 'waterfront' AS left_column, 'long' AS right_column, CASE WHEN regr_count(waterfront, long) >= 2 AND regr_sxx(waterfront, long) * regr_syy(waterfront, long) > 0 THEN regr_sxy(waterfront, long) / sqrt(regr_sxx(waterfront, long) * regr_syy(waterfront, long)) END AS r FROM sales
UNION ALL
SELECT 'waterfront' AS left_column, 'sqft_living15' AS right_column, CASE WHEN regr_count(waterfront, sqft_living15) >= 2 AND regr_sxx(waterfront, sqft_living15) * regr_syy(waterfront, sqft_living15) > 0 THEN regr_sxy(waterfront, sqft_living15) / sqrt(regr_sxx(waterfront, sqft_living15) * regr_syy(waterfront, sqft_living15)) END AS r FROM sales
UNION ALL
SELECT 'waterfront' AS left_column, 'sqft_lot15' AS right_column, CASE WHEN regr_count(waterfront, sqft_lot15) >= 2 AND regr_sxx(waterfront, sqft_lot15) * regr_syy(waterfront, sqft_lot15) > 0 THEN regr_sxy(waterfront, sqft_lot15) / sqrt(regr_sxx(waterfront, sqft_lot15) * regr_syy(waterfront, sqft_lot15)) END AS r FROM sales
UNION ALL
SELECT 'view' AS left_column, 'price' AS right_column, CASE WHEN regr_count(view, price) >= 2 AND regr_sxx(view, price) * regr_syy(view, price) > 0 THEN regr_sxy(view, price) / sqrt(regr_sxx(view, price) * regr_syy(view, price)) END AS r FROM sales
UNION ALL
SELECT 'view' AS left_column, 'bedrooms' AS right_column, CASE WHEN regr_count(view, bedrooms) >= 2 AND regr_sxx(view, bedrooms) * regr_syy(view, bedrooms) > 0 THEN regr_sxy(view, bedrooms) / sqrt(regr_sxx(view, bedrooms) * regr_syy(view, bedrooms)) END AS r FROM sales
UNION ALL
SELECT 'view' AS left_column, 'bathrooms' AS right_column, CASE WHEN regr_count(view, bathrooms) >= 2 AND regr_sxx(view, bathrooms) * regr_syy(view, bathrooms) > 0 THEN regr_sxy(view, bathrooms) / sqrt(regr_sxx(view, bathrooms) * regr_syy(view, bathrooms)) END AS r FROM sales
UNION ALL
SELECT 'view' AS left_column, 'sqft_living' AS right_column, CASE WHEN regr_count(view, sqft_living) >= 2 AND regr_sxx(view, sqft_living) * regr_syy(view, sqft_living) > 0 THEN regr_sxy(view, sqft_living) / sqrt(regr_sxx(view, sqft_living) * regr_syy(view, sqft_living)) END AS r FROM sales
UNION ALL
SELECT 'view' AS left_column, 'sqft_lot' AS right_column, CASE WHEN regr_count(view, sqft_lot) >= 2 AND regr_sxx(view, sqft_lot) * regr_syy(view, sqft_lot) > 0 THEN regr_sxy(view, sqft_lot) / sqrt(regr_sxx(view, sqft_lot) * regr_syy(view, sqft_lot)) END AS r FROM sales
UNION ALL
SELECT 'view' AS left_column, 'floors' AS right_column, CASE WHEN regr_count(view, floors) >= 2 AND regr_sxx(view, floors) * regr_syy(view, floors) > 0 THEN regr_sxy(view, floors) / sqrt(regr_sxx(view, floors) * regr_syy(view, floors)) END AS r FROM sales
UNION ALL
SELECT 'view' AS left_column, 'waterfront' AS right_column, CASE WHEN regr_count(view, waterfront) >= 2 AND regr_sxx(view, waterfront) * regr_syy(view, waterfront) > 0 THEN regr_sxy(view, waterfront) / sqrt(regr_sxx(view, waterfront) * regr_syy(view, waterfront)) END AS r FROM sales
UNION ALL
SELECT 'view' AS left_column, 'view' AS right_column, CASE WHEN regr_count(view, view) >= 2 AND regr_sxx(view, view) * regr_syy(view, view) > 0 THEN regr_sxy(view, view) / sqrt(regr_sxx(view, view) * regr_syy(view, view)) END AS r FROM sales
UNION ALL
SELECT 'view' AS left_column, 'condition' AS right_column, CASE WHEN regr_count(view, condition) >= 2 AND regr_sxx(view, condition) * regr_syy(view, condition) > 0 THEN regr_sxy(view, condition) / sqrt(regr_sxx(view, condition) * regr_syy(view, condition)) END AS r FROM sales
UNION ALL
SELECT 'view' AS left_column, 'grade' AS right_column, CASE WHEN regr_count(view, grade) >= 2 AND regr_sxx(view, grade) * regr_syy(view, grade) > 0 THEN regr_sxy(view, grade) / sqrt(regr_sxx(view, grade) * regr_syy(view, grade)) END AS r FROM sales
UNION ALL
SELECT 'view' AS left_column, 'sqft_above' AS right_column, CASE WHEN regr_count(view, sqft_above) >= 2 AND regr_sxx(view, sqft_above) * regr_syy(view, sqft_above) > 0 THEN regr_sxy(view, sqft_above) / sqrt(regr_sxx(view, sqft_above) * regr_syy(view, sqft_above)) END AS r FROM sales
UNION ALL
SELECT 'view' AS left_column, 'sqft_basement' AS right_column, CASE WHEN regr_count(view, sqft_basement) >= 2 AND regr_sxx(view, sqft_basement) * regr_syy(view, sqft_basement) > 0 THEN regr_sxy(view, sqft_basement) / sqrt(regr_sxx(view, sqft_basement) * regr_syy(view, sqft_basement)) END AS r FROM sales
UNION ALL
SELECT 'view' AS left_column, 'yr_built' AS right_column, CASE WHEN regr_count(view, yr_built) >= 2 AND regr_sxx(view, yr_built) * regr_syy(view, yr_built) > 0 THEN regr_sxy(view, yr_built) / sqrt(regr_sxx(view, yr_built) * regr_syy(view, yr_built)) END AS r FROM sales
UNION ALL
SELECT 'view' AS left_column, 'yr_renovated' AS right_column, CASE WHEN regr_count(view, yr_renovated) >= 2 AND regr_sxx(view, yr_renovated) * regr_syy(view, yr_renovated) > 0 THEN regr_sxy(view, yr_renovated) / sqrt(regr_sxx(view, yr_renovated) * regr_syy(view, yr_renovated)) END AS r FROM sales
UNION ALL
SELECT 'view' AS left_column, 'zipcode' AS right_column, CASE WHEN regr_count(view, zipcode) >= 2 AND regr_sxx(view, zipcode) * regr_syy(view, zipcode) > 0 THEN regr_sxy(view, zipcode) / sqrt(regr_sxx(view, zipcode) * regr_syy(view, zipcode)) END AS r FROM sales
UNION ALL
SELECT 'view' AS left_column, 'lat' AS right_column, CASE WHEN regr_count(view, lat) >= 2 AND regr_sxx(view, lat) * regr_syy(view, lat) > 0 THEN regr_sxy(view, lat) / sqrt(regr_sxx(view, lat) * regr_syy(view, lat)) END AS r FROM sales
UNION ALL
SELECT 'view' AS left_column, 'long' AS right_column, CASE WHEN regr_count(view, long) >= 2 AND regr_sxx(view, long) * regr_syy(view, long) > 0 THEN regr_sxy(view, long) / sqrt(regr_sxx(view, long) * regr_syy(view, long)) END AS r FROM sales
UNION ALL
SELECT 'view' AS left_column, 'sqft_living15' AS right_column, CASE WHEN regr_count(view, sqft_living15) >= 2 AND regr_sxx(view, sqft_living15) * regr_syy(view, sqft_living15) > 0 THEN regr_sxy(view, sqft_living15) / sqrt(regr_sxx(view, sqft_living15) * regr_syy(view, sqft_living15)) END AS r FROM sales
UNION ALL
SELECT 'view' AS left_column, 'sqft_lot15' AS right_column, CASE WHEN regr_count(view, sqft_lot15) >= 2 AND regr_sxx(view, sqft_lot15) * regr_syy(view, sqft_lot15) > 0 THEN regr_sxy(view, sqft_lot15) / sqrt(regr_sxx(view, sqft_lot15) * regr_syy(view, sqft_lot15)) END AS r FROM sales
UNION ALL
SELECT 'condition' AS left_column, 'price' AS right_column, CASE WHEN regr_count(condition, price) >= 2 AND regr_sxx(condition, price) * regr_syy(condition, price) > 0 THEN regr_sxy(condition, price) / sqrt(regr_sxx(condition, price) * regr_syy(condition, price)) END AS r FROM sales
UNION ALL
SELECT 'condition' AS left_column, 'bedrooms' AS right_column, CASE WHEN regr_count(condition, bedrooms) >= 2 AND regr_sxx(condition, bedrooms) * regr_syy(condition, bedrooms) > 0 THEN regr_sxy(condition, bedrooms) / sqrt(regr_sxx(condition, bedrooms) * regr_syy(condition, bedrooms)) END AS r FROM sales
UNION ALL
SELECT 'condition' AS left_column, 'bathrooms' AS right_column, CASE WHEN regr_count(condition, bathrooms) >= 2 AND regr_sxx(condition, bathrooms) * regr_syy(condition, bathrooms) > 0 THEN regr_sxy(condition, bathrooms) / sqrt(regr_sxx(condition, bathrooms) * regr_syy(condition, bathrooms)) END AS r FROM sales
UNION ALL
SELECT 'condition' AS left_column, 'sqft_living' AS right_column, CASE WHEN regr_count(condition, sqft_living) >= 2 AND regr_sxx(condition, sqft_living) * regr_syy(condition, sqft_living) > 0 THEN regr_sxy(condition, sqft_living) / sqrt(regr_sxx(condition, sqft_living) * regr_syy(condition, sqft_living)) END AS r FROM sales
UNION ALL
SELECT 'condition' AS left_column, 'sqft_lot' AS right_column, CASE WHEN regr_count(condition, sqft_lot) >= 2 AND regr_sxx(condition, sqft_lot) * regr_syy(condition, sqft_lot) > 0 THEN regr_sxy(condition, sqft_lot) / sqrt(regr_sxx(condition, sqft_lot) * regr_syy(condition, sqft_lot)) END AS r FROM sales
UNION ALL
SELECT 'condition' AS left_column, 'floors' AS right_column, CASE WHEN regr_count(condition, floors) >= 2 AND regr_sxx(condition, floors) * regr_syy(condition, floors) > 0 THEN regr_sxy(condition, floors) / sqrt(regr_sxx(condition, floors) * regr_syy(condition, floors)) END AS r FROM sales
UNION ALL
SELECT 'condition' AS left_column, 'waterfront' AS right_column, CASE WHEN regr_count(condition, waterfront) >= 2 AND regr_sxx(condition, waterfront) * regr_syy(condition, waterfront) > 0 THEN regr_sxy(condition, waterfront) / sqrt(regr_sxx(condition, waterfront) * regr_syy(condition, waterfront)) END AS r FROM sales
UNION ALL
SELECT 'condition' AS left_column, 'view' AS right_column, CASE WHEN regr_count(condition, view) >= 2 AND regr_sxx(condition, view) * regr_syy(condition, view) > 0 THEN regr_sxy(condition, view) / sqrt(regr_sxx(condition, view) * regr_syy(condition, view)) END AS r FROM sales
UNION ALL
SELECT 'condition' AS left_column, 'condition' AS right_column, CASE WHEN regr_count(condition, condition) >= 2 AND regr_sxx(condition, condition) * regr_syy(condition, condition) > 0 THEN regr_sxy(condition, condition) / sqrt(regr_sxx(condition, condition) * regr_syy(condition, condition)) END AS r FROM sales
UNION ALL
SELECT 'condition' AS left_column, 'grade' AS right_column, CASE WHEN regr_count(condition, grade) >= 2 AND regr_sxx(condition, grade) * regr_syy(condition, grade) > 0 THEN regr_sxy(condition, grade) / sqrt(regr_sxx(condition, grade) * regr_syy(condition, grade)) END AS r FROM sales
UNION ALL
SELECT 'condition' AS left_column, 'sqft_above' AS right_column, CASE WHEN regr_count(condition, sqft_above) >= 2 AND regr_sxx(condition, sqft_above) * regr_syy(condition, sqft_above) > 0 THEN regr_sxy(condition, sqft_above) / sqrt(regr_sxx(condition, sqft_above) * regr_syy(condition, sqft_above)) END AS r FROM sales
UNION ALL
SELECT 'condition' AS left_column, 'sqft_basement' AS right_column, CASE WHEN regr_count(condition, sqft_basement) >= 2 AND regr_sxx(condition, sqft_basement) * regr_syy(condition, sqft_basement) > 0 THEN regr_sxy(condition, sqft_basement) / sqrt(regr_sxx(condition, sqft_basement) * regr_syy(condition, sqft_basement)) END AS r FROM sales
UNION ALL
SELECT 'condition' AS left_column, 'yr_built' AS right_column, CASE WHEN regr_count(condition, yr_built) >= 2 AND regr_sxx(condition, yr_built) * regr_syy(condition, yr_built) > 0 THEN regr_sxy(condition, yr_built) / sqrt(regr_sxx(condition, yr_built) * regr_syy(condition, yr_built)) END AS r FROM sales
UNION ALL
SELECT 'condition' AS left_column, 'yr_renovated' AS right_column, CASE WHEN regr_count(condition, yr_renovated) >= 2 AND regr_sxx(condition, yr_renovated) * regr_syy(condition, yr_renovated) > 0 THEN regr_sxy(condition, yr_renovated) / sqrt(regr_sxx(condition, yr_renovated) * regr_syy(condition, yr_renovated)) END AS r FROM sales
UNION ALL
SELECT 'condition' AS left_column, 'zipcode' AS right_column, CASE WHEN regr_count(condition, zipcode) >= 2 AND regr_sxx(condition, zipcode) * regr_syy(condition, zipcode) > 0 THEN regr_sxy(condition, zipcode) / sqrt(regr_sxx(condition, zipcode) * regr_syy(condition, zipcode)) END AS r FROM sales
UNION ALL
SELECT 'condition' AS left_column, 'lat' AS right_column, CASE WHEN regr_count(condition, lat) >= 2 AND regr_sxx(condition, lat) * regr_syy(condition, lat) > 0 THEN regr_sxy(condition, lat) / sqrt(regr_sxx(condition, lat) * regr_syy(condition, lat)) END AS r FROM sales
UNION ALL
SELECT 'condition' AS left_column, 'long' AS right_column, CASE WHEN regr_count(condition, long) >= 2 AND regr_sxx(condition, long) * regr_syy(condition, long) > 0 THEN regr_sxy(condition, long) / sqrt(regr_sxx(condition, long) * regr_syy(condition, long)) END AS r FROM sales
UNION ALL
SELECT 'condition' AS left_column, 'sqft_living15' AS right_column, CASE WHEN regr_count(condition, sqft_living15) >= 2 AND regr_sxx(condition, sqft_living15) * regr_syy(condition, sqft_living15) > 0 THEN regr_sxy(condition, sqft_living15) / sqrt(regr_sxx(condition, sqft_living15) * regr_syy(condition, sqft_living15)) END AS r FROM sales
UNION ALL
SELECT 'condition' AS left_column, 'sqft_lot15' AS right_column, CASE WHEN regr_count(condition, sqft_lot15) >= 2 AND regr_sxx(condition, sqft_lot15) * regr_syy(condition, sqft_lot15) > 0 THEN regr_sxy(condition, sqft_lot15) / sqrt(regr_sxx(condition, sqft_lot15) * regr_syy(condition, sqft_lot15)) END AS r FROM sales
UNION ALL
SELECT 'grade' AS left_column, 'price' AS right_column, CASE WHEN regr_count(grade, price) >= 2 AND regr_sxx(grade, price) * regr_syy(grade, price) > 0 THEN regr_sxy(grade, price) / sqrt(regr_sxx(grade, price) * regr_syy(grade, price)) END AS r FROM sales
UNION ALL
SELECT 'grade' AS left_column, 'bedrooms' AS right_column, CASE WHEN regr_count(grade, bedrooms) >= 2 AND regr_sxx(grade, bedrooms) * regr_syy(grade, bedrooms) > 0 THEN regr_sxy(grade, bedrooms) / sqrt(regr_sxx(grade, bedrooms) * regr_syy(grade, bedrooms)) END AS r FROM sales
UNION ALL
SELECT 'grade' AS left_column, 'bathrooms' AS right_column, CASE WHEN regr_count(grade, bathrooms) >= 2 AND regr_sxx(grade, bathrooms) * regr_syy(grade, bathrooms) > 0 THEN regr_sxy(grade, bathrooms) / sqrt(regr_sxx(grade, bathrooms) * regr_syy(grade, bathrooms)) END AS r FROM sales
UNION ALL
SELECT 'grade' AS left_column, 'sqft_living' AS right_column, CASE WHEN regr_count(grade, sqft_living) >= 2 AND regr_sxx(grade, sqft_living) * regr_syy(grade, sqft_living) > 0 THEN regr_sxy(grade, sqft_living) / sqrt(regr_sxx(grade, sqft_living) * regr_syy(grade, sqft_living)) END AS r FROM sales
UNION ALL
SELECT 'grade' AS left_column, 'sqft_lot' AS right_column, CASE WHEN regr_count(grade, sqft_lot) >= 2 AND regr_sxx(grade, sqft_lot) * regr_syy(grade, sqft_lot) > 0 THEN regr_sxy(grade, sqft_lot) / sqrt(regr_sxx(grade, sqft_lot) * regr_syy(grade, sqft_lot)) END AS r FROM sales
UNION ALL
SELECT 'grade' AS left_column, 'floors' AS right_column, CASE WHEN regr_count(grade, floors) >= 2 AND regr_sxx(grade, floors) * regr_syy(grade, floors) > 0 THEN regr_sxy(grade, floors) / sqrt(regr_sxx(grade, floors) * regr_syy(grade, floors)) END AS r FROM sales
UNION ALL
SELECT 'grade' AS left_column, 'waterfront' AS right_column, CASE WHEN regr_count(grade, waterfront) >= 2 AND regr_sxx(grade, waterfront) * regr_syy(grade, waterfront) > 0 THEN regr_sxy(grade, waterfront) / sqrt(regr_sxx(grade, waterfront) * regr_syy(grade, waterfront)) END AS r FROM sales
UNION ALL
SELECT 'grade' AS left_column, 'view' AS right_column, CASE WHEN regr_count(grade, view) >= 2 AND regr_sxx(grade, view) * regr_syy(grade, view) > 0 THEN regr_sxy(grade, view) / sqrt(regr_sxx(grade, view) * regr_syy(grade, view)) END AS r FROM sales
UNION ALL
SELECT 'grade' AS left_column, 'condition' AS right_column, CASE WHEN regr_count(grade, condition) >= 2 AND regr_sxx(grade, condition) * regr_syy(grade, condition) > 0 THEN regr_sxy(grade, condition) / sqrt(regr_sxx(grade, condition) * regr_syy(grade, condition)) END AS r FROM sales
UNION ALL
SELECT 'grade' AS left_column, 'grade' AS right_column, CASE WHEN regr_count(grade, grade) >= 2 AND regr_sxx(grade, grade) * regr_syy(grade, grade) > 0 THEN regr_sxy(grade, grade) / sqrt(regr_sxx(grade, grade) * regr_syy(grade, grade)) END AS r FROM sales
UNION ALL
SELECT 'grade' AS left_column, 'sqft_above' AS right_column, CASE WHEN regr_count(grade, sqft_above) >= 2 AND regr_sxx(grade, sqft_above) * regr_syy(grade, sqft_above) > 0 THEN regr_sxy(grade, sqft_above) / sqrt(regr_sxx(grade, sqft_above) * regr_syy(grade, sqft_above)) END AS r FROM sales
UNION ALL
SELECT 'grade' AS left_column, 'sqft_basement' AS right_column, CASE WHEN regr_count(grade, sqft_basement) >= 2 AND regr_sxx(grade, sqft_basement) * regr_syy(grade, sqft_basement) > 0 THEN regr_sxy(grade, sqft_basement) / sqrt(regr_sxx(grade, sqft_basement) * regr_syy(grade, sqft_basement)) END AS r FROM sales
UNION ALL
SELECT 'grade' AS left_column, 'yr_built' AS right_column, CASE WHEN regr_count(grade, yr_built) >= 2 AND regr_sxx(grade, yr_built) * regr_syy(grade, yr_built) > 0 THEN regr_sxy(grade, yr_built) / sqrt(regr_sxx(grade, yr_built) * regr_syy(grade, yr_built)) END AS r FROM sales
UNION ALL
SELECT 'grade' AS left_column, 'yr_renovated' AS right_column, CASE WHEN regr_count(grade, yr_renovated) >= 2 AND regr_sxx(grade, yr_renovated) * regr_syy(grade, yr_renovated) > 0 THEN regr_sxy(grade, yr_renovated) / sqrt(regr_sxx(grade, yr_renovated) * regr_syy(grade, yr_renovated)) END AS r FROM sales
UNION ALL
SELECT 'grade' AS left_column, 'zipcode' AS right_column, CASE WHEN regr_count(grade, zipcode) >= 2 AND regr_sxx(grade, zipcode) * regr_syy(grade, zipcode) > 0 THEN regr_sxy(grade, zipcode) / sqrt(regr_sxx(grade, zipcode) * regr_syy(grade, zipcode)) END AS r FROM sales
UNION ALL
SELECT 'grade' AS left_column, 'lat' AS right_column, CASE WHEN regr_count(grade, lat) >= 2 AND regr_sxx(grade, lat) * regr_syy(grade, lat) > 0 THEN regr_sxy(grade, lat) / sqrt(regr_sxx(grade, lat) * regr_syy(grade, lat)) END AS r FROM sales
UNION ALL
SELECT 'grade' AS left_column, 'long' AS right_column, CASE WHEN regr_count(grade, long) >= 2 AND regr_sxx(grade, long) * regr_syy(grade, long) > 0 THEN regr_sxy(grade, long) / sqrt(regr_sxx(grade, long) * regr_syy(grade, long)) END AS r FROM sales
UNION ALL
SELECT 'grade' AS left_column, 'sqft_living15' AS right_column, CASE WHEN regr_count(grade, sqft_living15) >= 2 AND regr_sxx(grade, sqft_living15) * regr_syy(grade, sqft_living15) > 0 THEN regr_sxy(grade, sqft_living15) / sqrt(regr_sxx(grade, sqft_living15) * regr_syy(grade, sqft_living15)) END AS r FROM sales
UNION ALL
SELECT 'grade' AS left_column, 'sqft_lot15' AS right_column, CASE WHEN regr_count(grade, sqft_lot15) >= 2 AND regr_sxx(grade, sqft_lot15) * regr_syy(grade, sqft_lot15) > 0 THEN regr_sxy(grade, sqft_lot15) / sqrt(regr_sxx(grade, sqft_lot15) * regr_syy(grade, sqft_lot15)) END AS r FROM sales
UNION ALL
SELECT 'sqft_above' AS left_column, 'price' AS right_column, CASE WHEN regr_count(sqft_above, price) >= 2 AND regr_sxx(sqft_above, price) * regr_syy(sqft_above, price) > 0 THEN regr_sxy(sqft_above, price) / sqrt(regr_sxx(sqft_above, price) * regr_syy(sqft_above, price)) END AS r FROM sales
UNION ALL
SELECT 'sqft_above' AS left_column, 'bedrooms' AS right_column, CASE WHEN regr_count(sqft_above, bedrooms) >= 2 AND regr_sxx(sqft_above, bedrooms) * regr_syy(sqft_above, bedrooms) > 0 THEN regr_sxy(sqft_above, bedrooms) / sqrt(regr_sxx(sqft_above, bedrooms) * regr_syy(sqft_above, bedrooms)) END AS r FROM sales
UNION ALL
SELECT 'sqft_above' AS left_column, 'bathrooms' AS right_column, CASE WHEN regr_count(sqft_above, bathrooms) >= 2 AND regr_sxx(sqft_above, bathrooms) * regr_syy(sqft_above, bathrooms) > 0 THEN regr_sxy(sqft_above, bathrooms) / sqrt(regr_sxx(sqft_above, bathrooms) * regr_syy(sqft_above, bathrooms)) END AS r FROM sales
UNION ALL
SELECT 'sqft_above' AS left_column, 'sqft_living' AS right_column, CASE WHEN regr_count(sqft_above, sqft_living) >= 2 AND regr_sxx(sqft_above, sqft_living) * regr_syy(sqft_above, sqft_living) > 0 THEN regr_sxy(sqft_above, sqft_living) / sqrt(regr_sxx(sqft_above, sqft_living) * regr_syy(sqft_above, sqft_living)) END AS r FROM sales
UNION ALL
SELECT 'sqft_above' AS left_column, 'sqft_lot' AS right_column, CASE WHEN regr_count(sqft_above, sqft_lot) >= 2 AND regr_sxx(sqft_above, sqft_lot) * regr_syy(sqft_above, sqft_lot) > 0 THEN regr_sxy(sqft_above, sqft_lot) / sqrt(regr_sxx(sqft_above, sqft_lot) * regr_syy(sqft_above, sqft_lot)) END AS r FROM sales
UNION ALL
SELECT 'sqft_above' AS left_column, 'floors' AS right_column, CASE WHEN regr_count(sqft_above, floors) >= 2 AND regr_sxx(sqft_above, floors) * regr_syy(sqft_above, floors) > 0 THEN regr_sxy(sqft_above, floors) / sqrt(regr_sxx(sqft_above, floors) * regr_syy(sqft_above, floors)) END AS r FROM sales
UNION ALL
SELECT 'sqft_above' AS left_column, 'waterfront' AS right_column, CASE WHEN regr_count(sqft_above, waterfront) >= 2 AND regr_sxx(sqft_above, waterfront) * regr_syy(sqft_above, waterfront) > 0 THEN regr_sxy(sqft_above, waterfront) / sqrt(regr_sxx(sqft_above, waterfront) * regr_syy(sqft_above, waterfront)) END AS r FROM sales
UNION ALL
SELECT 'sqft_above' AS left_column, 'view' AS right_column, CASE WHEN regr_count(sqft_above, view) >= 2 AND regr_sxx(sqft_above, view) * regr_syy(sqft_above, view) > 0 THEN regr_sxy(sqft_above, view) / sqrt(regr_sxx(sqft_above, view) * regr_syy(sqft_above, view)) END AS r FROM sales
UNION ALL
SELECT 'sqft_above' AS left_column, 'condition' AS right_column, CASE WHEN regr_count(sqft_above, condition) >= 2 AND regr_sxx(sqft_above, condition) * regr_syy(sqft_above, condition) > 0 THEN regr_sxy(sqft_above, condition) / sqrt(regr_sxx(sqft_above, condition) * regr_syy(sqft_above, condition)) END AS r FROM sales
UNION ALL
SELECT 'sqft_above' AS left_column, 'grade' AS right_column, CASE WHEN regr_count(sqft_above, grade) >= 2 AND regr_sxx(sqft_above, grade) * regr_syy(sqft_above, grade) > 0 THEN regr_sxy(sqft_above, grade) / sqrt(regr_sxx(sqft_above, grade) * regr_syy(sqft_above, grade)) END AS r FROM sales
UNION ALL
SELECT 'sqft_above' AS left_column, 'sqft_above' AS right_column, CASE WHEN regr_count(sqft_above, sqft_above) >= 2 AND regr_sxx(sqft_above, sqft_above) * regr_syy(sqft_above, sqft_above) > 0 THEN regr_sxy(sqft_above, sqft_above) / sqrt(regr_sxx(sqft_above, sqft_above) * regr_syy(sqft_above, sqft_above)) END AS r FROM sales
UNION ALL
SELECT 'sqft_above' AS left_column, 'sqft_basement' AS right_column, CASE WHEN regr_count(sqft_above, sqft_basement) >= 2 AND regr_sxx(sqft_above, sqft_basement) * regr_syy(sqft_above, sqft_basement) > 0 THEN regr_sxy(sqft_above, sqft_basement) / sqrt(regr_sxx(sqft_above, sqft_basement) * regr_syy(sqft_above, sqft_basement)) END AS r FROM sales
UNION ALL
SELECT 'sqft_above' AS left_column, 'yr_built' AS right_column, CASE WHEN regr_count(sqft_above, yr_built) >= 2 AND regr_sxx(sqft_above, yr_built) * regr_syy(sqft_above, yr_built) > 0 THEN regr_sxy(sqft_above, yr_built) / sqrt(regr_sxx(sqft_above, yr_built) * regr_syy(sqft_above, yr_built)) END AS r FROM sales
UNION ALL
SELECT 'sqft_above' AS left_column, 'yr_renovated' AS right_column, CASE WHEN regr_count(sqft_above, yr_renovated) >= 2 AND regr_sxx(sqft_above, yr_renovated) * regr_syy(sqft_above, yr_renovated) > 0 THEN regr_sxy(sqft_above, yr_renovated) / sqrt(regr_sxx(sqft_above, yr_renovated) * regr_syy(sqft_above, yr_renovated)) END AS r FROM sales
UNION ALL
SELECT 'sqft_above' AS left_column, 'zipcode' AS right_column, CASE WHEN regr_count(sqft_above, zipcode) >= 2 AND regr_sxx(sqft_above, zipcode) * regr_syy(sqft_above, zipcode) > 0 THEN regr_sxy(sqft_above, zipcode) / sqrt(regr_sxx(sqft_above, zipcode) * regr_syy(sqft_above, zipcode)) END AS r FROM sales
UNION ALL
SELECT 'sqft_above' AS left_column, 'lat' AS right_column, CASE WHEN regr_count(sqft_above, lat) >= 2 AND regr_sxx(sqft_above, lat) * regr_syy(sqft_above, lat) > 0 THEN regr_sxy(sqft_above, lat) / sqrt(regr_sxx(sqft_above, lat) * regr_syy(sqft_above, lat)) END AS r FROM sales
UNION ALL
SELECT 'sqft_above' AS left_column, 'long' AS right_column, CASE WHEN regr_count(sqft_above, long) >= 2 AND regr_sxx(sqft_above, long) * regr_syy(sqft_above, long) > 0 THEN regr_sxy(sqft_above, long) / sqrt(regr_sxx(sqft_above, long) * regr_syy(sqft_above, long)) END AS r FROM sales
UNION ALL
SELECT 'sqft_above' AS left_column, 'sqft_living15' AS right_column, CASE WHEN regr_count(sqft_above, sqft_living15) >= 2 AND regr_sxx(sqft_above, sqft_living15) * regr_syy(sqft_above, sqft_living15) > 0 THEN regr_sxy(sqft_above, sqft_living15) / sqrt(regr_sxx(sqft_above, sqft_living15) * regr_syy(sqft_above, sqft_living15)) END AS r FROM sales
UNION ALL
SELECT 'sqft_above' AS left_column, 'sqft_lot15' AS right_column, CASE WHEN regr_count(sqft_above, sqft_lot15) >= 2 AND regr_sxx(sqft_above, sqft_lot15) * regr_syy(sqft_above, sqft_lot15) > 0 THEN regr_sxy(sqft_above, sqft_lot15) / sqrt(regr_sxx(sqft_above, sqft_lot15) * regr_syy(sqft_above, sqft_lot15)) END AS r FROM sales
UNION ALL
SELECT 'sqft_basement' AS left_column, 'price' AS right_column, CASE WHEN regr_count(sqft_basement, price) >= 2 AND regr_sxx(sqft_basement, price) * regr_syy(sqft_basement, price) > 0 THEN regr_sxy(sqft_basement, price) / sqrt(regr_sxx(sqft_basement, price) * regr_syy(sqft_basement, price)) END AS r FROM sales
UNION ALL
SELECT 'sqft_basement' AS left_column, 'bedrooms' AS right_column, CASE WHEN regr_count(sqft_basement, bedrooms) >= 2 AND regr_sxx(sqft_basement, bedrooms) * regr_syy(sqft_basement, bedrooms) > 0 THEN regr_sxy(sqft_basement, bedrooms) / sqrt(regr_sxx(sqft_basement, bedrooms) * regr_syy(sqft_basement, bedrooms)) END AS r FROM sales
UNION ALL
SELECT 'sqft_basement' AS left_column, 'bathrooms' AS right_column, CASE WHEN regr_count(sqft_basement, bathrooms) >= 2 AND regr_sxx(sqft_basement, bathrooms) * regr_syy(sqft_basement, bathrooms) > 0 THEN regr_sxy(sqft_basement, bathrooms) / sqrt(regr_sxx(sqft_basement, bathrooms) * regr_syy(sqft_basement, bathrooms)) END AS r FROM sales
UNION ALL
SELECT 'sqft_basement' AS left_column, 'sqft_living' AS right_column, CASE WHEN regr_count(sqft_basement, sqft_living) >= 2 AND regr_sxx(sqft_basement, sqft_living) * regr_syy(sqft_basement, sqft_living) > 0 THEN regr_sxy(sqft_basement, sqft_living) / sqrt(regr_sxx(sqft_basement, sqft_living) * regr_syy(sqft_basement, sqft_living)) END AS r FROM sales
UNION ALL
SELECT 'sqft_basement' AS left_column, 'sqft_lot' AS right_column, CASE WHEN regr_count(sqft_basement, sqft_lot) >= 2 AND regr_sxx(sqft_basement, sqft_lot) * regr_syy(sqft_basement, sqft_lot) > 0 THEN regr_sxy(sqft_basement, sqft_lot) / sqrt(regr_sxx(sqft_basement, sqft_lot) * regr_syy(sqft_basement, sqft_lot)) END AS r FROM sales
UNION ALL
SELECT 'sqft_basement' AS left_column, 'floors' AS right_column, CASE WHEN regr_count(sqft_basement, floors) >= 2 AND regr_sxx(sqft_basement, floors) * regr_syy(sqft_basement, floors) > 0 THEN regr_sxy(sqft_basement, floors) / sqrt(regr_sxx(sqft_basement, floors) * regr_syy(sqft_basement, floors)) END AS r FROM sales
UNION ALL
SELECT 'sqft_basement' AS left_column, 'waterfront' AS right_column, CASE WHEN regr_count(sqft_basement, waterfront) >= 2 AND regr_sxx(sqft_basement, waterfront) * regr_syy(sqft_basement, waterfront) > 0 THEN regr_sxy(sqft_basement, waterfront) / sqrt(regr_sxx(sqft_basement, waterfront) * regr_syy(sqft_basement, waterfront)) END AS r FROM sales
UNION ALL
SELECT 'sqft_basement' AS left_column, 'view' AS right_column, CASE WHEN regr_count(sqft_basement, view) >= 2 AND regr_sxx(sqft_basement, view) * regr_syy(sqft_basement, view) > 0 THEN regr_sxy(sqft_basement, view) / sqrt(regr_sxx(sqft_basement, view) * regr_syy(sqft_basement, view)) END AS r FROM sales
UNION ALL
SELECT 'sqft_basement' AS left_column, 'condition' AS right_column, CASE WHEN regr_count(sqft_basement, condition) >= 2 AND regr_sxx(sqft_basement, condition) * regr_syy(sqft_basement, condition) > 0 THEN regr_sxy(sqft_basement, condition) / sqrt(regr_sxx(sqft_basement, condition) * regr_syy(sqft_basement, condition)) END AS r FROM sales
UNION ALL
SELECT 'sqft_basement' AS left_column, 'grade' AS right_column, CASE WHEN regr_count(sqft_basement, grade) >= 2 AND regr_sxx(sqft_basement, grade) * regr_syy(sqft_basement, grade) > 0 THEN regr_sxy(sqft_basement, grade) / sqrt(regr_sxx(sqft_basement, grade) * regr_syy(sqft_basement, grade)) END AS r FROM sales
UNION ALL
SELECT 'sqft_basement' AS left_column, 'sqft_above' AS right_column, CASE WHEN regr_count(sqft_basement, sqft_above) >= 2 AND regr_sxx(sqft_basement, sqft_above) * regr_syy(sqft_basement, sqft_above) > 0 THEN regr_sxy(sqft_basement, sqft_above) / sqrt(regr_sxx(sqft_basement, sqft_above) * regr_syy(sqft_basement, sqft_above)) END AS r FROM sales
UNION ALL
SELECT 'sqft_basement' AS left_column, 'sqft_basement' AS right_column, CASE WHEN regr_count(sqft_basement, sqft_basement) >= 2 AND regr_sxx(sqft_basement, sqft_basement) * regr_syy(sqft_basement, sqft_basement) > 0 THEN regr_sxy(sqft_basement, sqft_basement) / sqrt(regr_sxx(sqft_basement, sqft_basement) * regr_syy(sqft_basement, sqft_basement)) END AS r FROM sales
UNION ALL
SELECT 'sqft_basement' AS left_column, 'yr_built' AS right_column, CASE WHEN regr_count(sqft_basement, yr_built) >= 2 AND regr_sxx(sqft_basement, yr_built) * regr_syy(sqft_basement, yr_built) > 0 THEN regr_sxy(sqft_basement, yr_built) / sqrt(regr_sxx(sqft_basement, yr_built) * regr_syy(sqft_basement, yr_built)) END AS r FROM sales
UNION ALL
SELECT 'sqft_basement' AS left_column, 'yr_renovated' AS right_column, CASE WHEN regr_count(sqft_basement, yr_renovated) >= 2 AND regr_sxx(sqft_basement, yr_renovated) * regr_syy(sqft_basement, yr_renovated) > 0 THEN regr_sxy(sqft_basement, yr_renovated) / sqrt(regr_sxx(sqft_basement, yr_renovated) * regr_syy(sqft_basement, yr_renovated)) END AS r FROM sales
UNION ALL
SELECT 'sqft_basement' AS left_column, 'zipcode' AS right_column, CASE WHEN regr_count(sqft_basement, zipcode) >= 2 AND regr_sxx(sqft_basement, zipcode) * regr_syy(sqft_basement, zipcode) > 0 THEN regr_sxy(sqft_basement, zipcode) / sqrt(regr_sxx(sqft_basement, zipcode) * regr_syy(sqft_basement, zipcode)) END AS r FROM sales
UNION ALL
SELECT 'sqft_basement' AS left_column, 'lat' AS right_column, CASE WHEN regr_count(sqft_basement, lat) >= 2 AND regr_sxx(sqft_basement, lat) * regr_syy(sqft_basement, lat) > 0 THEN regr_sxy(sqft_basement, lat) / sqrt(regr_sxx(sqft_basement, lat) * regr_syy(sqft_basement, lat)) END AS r FROM sales
UNION ALL
SELECT 'sqft_basement' AS left_column, 'long' AS right_column, CASE WHEN regr_count(sqft_basement, long) >= 2 AND regr_sxx(sqft_basement, long) * regr_syy(sqft_basement, long) > 0 THEN regr_sxy(sqft_basement, long) / sqrt(regr_sxx(sqft_basement, long) * regr_syy(sqft_basement, long)) END AS r FROM sales
UNION ALL
SELECT 'sqft_basement' AS left_column, 'sqft_living15' AS right_column, CASE WHEN regr_count(sqft_basement, sqft_living15) >= 2 AND regr_sxx(sqft_basement, sqft_living15) * regr_syy(sqft_basement, sqft_living15) > 0 THEN regr_sxy(sqft_basement, sqft_living15) / sqrt(regr_sxx(sqft_basement, sqft_living15) * regr_syy(sqft_basement, sqft_living15)) END AS r FROM sales
UNION ALL
SELECT 'sqft_basement' AS left_column, 'sqft_lot15' AS right_column, CASE WHEN regr_count(sqft_basement, sqft_lot15) >= 2 AND regr_sxx(sqft_basement, sqft_lot15) * regr_syy(sqft_basement, sqft_lot15) > 0 THEN regr_sxy(sqft_basement, sqft_lot15) / sqrt(regr_sxx(sqft_basement, sqft_lot15) * regr_syy(sqft_basement, sqft_lot15)) END AS r FROM sales
UNION ALL
SELECT 'yr_built' AS left_column, 'price' AS right_column, CASE WHEN regr_count(yr_built, price) >= 2 AND regr_sxx(yr_built, price) * regr_syy(yr_built, price) > 0 THEN regr_sxy(yr_built, price) / sqrt(regr_sxx(yr_built, price) * regr_syy(yr_built, price)) END AS r FROM sales
UNION ALL
SELECT 'yr_built' AS left_column, 'bedrooms' AS right_column, CASE WHEN regr_count(yr_built, bedrooms) >= 2 AND regr_sxx(yr_built, bedrooms) * regr_syy(yr_built, bedrooms) > 0 THEN regr_sxy(yr_built, bedrooms) / sqrt(regr_sxx(yr_built, bedrooms) * regr_syy(yr_built, bedrooms)) END AS r FROM sales
UNION ALL
SELECT 'yr_built' AS left_column, 'bathrooms' AS right_column, CASE WHEN regr_count(yr_built, bathrooms) >= 2 AND regr_sxx(yr_built, bathrooms) * regr_syy(yr_built, bathrooms) > 0 THEN regr_sxy(yr_built, bathrooms) / sqrt(regr_sxx(yr_built, bathrooms) * regr_syy(yr_built, bathrooms)) END AS r FROM sales
UNION ALL
SELECT 'yr_built' AS left_column, 'sqft_living' AS right_column, CASE WHEN regr_count(yr_built, sqft_living) >= 2 AND regr_sxx(yr_built, sqft_living) * regr_syy(yr_built, sqft_living) > 0 THEN regr_sxy(yr_built, sqft_living) / sqrt(regr_sxx(yr_built, sqft_living) * regr_syy(yr_built, sqft_living)) END AS r FROM sales
UNION ALL
SELECT 'yr_built' AS left_column, 'sqft_lot' AS right_column, CASE WHEN regr_count(yr_built, sqft_lot) >= 2 AND regr_sxx(yr_built, sqft_lot) * regr_syy(yr_built, sqft_lot) > 0 THEN regr_sxy(yr_built, sqft_lot) / sqrt(regr_sxx(yr_built, sqft_lot) * regr_syy(yr_built, sqft_lot)) END AS r FROM sales
UNION ALL
SELECT 'yr_built' AS left_column, 'floors' AS right_column, CASE WHEN regr_count(yr_built, floors) >= 2 AND regr_sxx(yr_built, floors) * regr_syy(yr_built, floors) > 0 THEN regr_sxy(yr_built, floors) / sqrt(regr_sxx(yr_built, floors) * regr_syy(yr_built, floors)) END AS r FROM sales
UNION ALL
SELECT 'yr_built' AS left_column, 'waterfront' AS right_column, CASE WHEN regr_count(yr_built, waterfront) >= 2 AND regr_sxx(yr_built, waterfront) * regr_syy(yr_built, waterfront) > 0 THEN regr_sxy(yr_built, waterfront) / sqrt(regr_sxx(yr_built, waterfront) * regr_syy(yr_built, waterfront)) END AS r FROM sales
UNION ALL
SELECT 'yr_built' AS left_column, 'view' AS right_column, CASE WHEN regr_count(yr_built, view) >= 2 AND regr_sxx(yr_built, view) * regr_syy(yr_built, view) > 0 THEN regr_sxy(yr_built, view) / sqrt(regr_sxx(yr_built, view) * regr_syy(yr_built, view)) END AS r FROM sales
UNION ALL
SELECT 'yr_built' AS left_column, 'condition' AS right_column, CASE WHEN regr_count(yr_built, condition) >= 2 AND regr_sxx(yr_built, condition) * regr_syy(yr_built, condition) > 0 THEN regr_sxy(yr_built, condition) / sqrt(regr_sxx(yr_built, condition) * regr_syy(yr_built, condition)) END AS r FROM sales
UNION ALL
SELECT 'yr_built' AS left_column, 'grade' AS right_column, CASE WHEN regr_count(yr_built, grade) >= 2 AND regr_sxx(yr_built, grade) * regr_syy(yr_built, grade) > 0 THEN regr_sxy(yr_built, grade) / sqrt(regr_sxx(yr_built, grade) * regr_syy(yr_built, grade)) END AS r FROM sales
UNION ALL
SELECT 'yr_built' AS left_column, 'sqft_above' AS right_column, CASE WHEN regr_count(yr_built, sqft_above) >= 2 AND regr_sxx(yr_built, sqft_above) * regr_syy(yr_built, sqft_above) > 0 THEN regr_sxy(yr_built, sqft_above) / sqrt(regr_sxx(yr_built, sqft_above) * regr_syy(yr_built, sqft_above)) END AS r FROM sales
UNION ALL
SELECT 'yr_built' AS left_column, 'sqft_basement' AS right_column, CASE WHEN regr_count(yr_built, sqft_basement) >= 2 AND regr_sxx(yr_built, sqft_basement) * regr_syy(yr_built, sqft_basement) > 0 THEN regr_sxy(yr_built, sqft_basement) / sqrt(regr_sxx(yr_built, sqft_basement) * regr_syy(yr_built, sqft_basement)) END AS r FROM sales
UNION ALL
SELECT 'yr_built' AS left_column, 'yr_built' AS right_column, CASE WHEN regr_count(yr_built, yr_built) >= 2 AND regr_sxx(yr_built, yr_built) * regr_syy(yr_built, yr_built) > 0 THEN regr_sxy(yr_built, yr_built) / sqrt(regr_sxx(yr_built, yr_built) * regr_syy(yr_built, yr_built)) END AS r FROM sales
UNION ALL
SELECT 'yr_built' AS left_column, 'yr_renovated' AS right_column, CASE WHEN regr_count(yr_built, yr_renovated) >= 2 AND regr_sxx(yr_built, yr_renovated) * regr_syy(yr_built, yr_renovated) > 0 THEN regr_sxy(yr_built, yr_renovated) / sqrt(regr_sxx(yr_built, yr_renovated) * regr_syy(yr_built, yr_renovated)) END AS r FROM sales
UNION ALL
SELECT 'yr_built' AS left_column, 'zipcode' AS right_column, CASE WHEN regr_count(yr_built, zipcode) >= 2 AND regr_sxx(yr_built, zipcode) * regr_syy(yr_built, zipcode) > 0 THEN regr_sxy(yr_built, zipcode) / sqrt(regr_sxx(yr_built, zipcode) * regr_syy(yr_built, zipcode)) END AS r FROM sales
UNION ALL
SELECT 'yr_built' AS left_column, 'lat' AS right_column, CASE WHEN regr_count(yr_built, lat) >= 2 AND regr_sxx(yr_built, lat) * regr_syy(yr_built, lat) > 0 THEN regr_sxy(yr_built, lat) / sqrt(regr_sxx(yr_built, lat) * regr_syy(yr_built, lat)) END AS r FROM sales
UNION ALL
SELECT 'yr_built' AS left_column, 'long' AS right_column, CASE WHEN regr_count(yr_built, long) >= 2 AND regr_sxx(yr_built, long) * regr_syy(yr_built, long) > 0 THEN regr_sxy(yr_built, long) / sqrt(regr_sxx(yr_built, long) * regr_syy(yr_built, long)) END AS r FROM sales
UNION ALL
SELECT 'yr_built' AS left_column, 'sqft_living15' AS right_column, CASE WHEN regr_count(yr_built, sqft_living15) >= 2 AND regr_sxx(yr_built, sqft_living15) * regr_syy(yr_built, sqft_living15) > 0 THEN regr_sxy(yr_built, sqft_living15) / sqrt(regr_sxx(yr_built, sqft_living15) * regr_syy(yr_built, sqft_living15)) END AS r FROM sales
UNION ALL
SELECT 'yr_built' AS left_column, 'sqft_lot15' AS right_column, CASE WHEN regr_count(yr_built, sqft_lot15) >= 2 AND regr_sxx(yr_built, sqft_lot15) * regr_syy(yr_built, sqft_lot15) > 0 THEN regr_sxy(yr_built, sqft_lot15) / sqrt(regr_sxx(yr_built, sqft_lot15) * regr_syy(yr_built, sqft_lot15)) END AS r FROM sales
UNION ALL
SELECT 'yr_renovated' AS left_column, 'price' AS right_column, CASE WHEN regr_count(yr_renovated, price) >= 2 AND regr_sxx(yr_renovated, price) * regr_syy(yr_renovated, price) > 0 THEN regr_sxy(yr_renovated, price) / sqrt(regr_sxx(yr_renovated, price) * regr_syy(yr_renovated, price)) END AS r FROM sales
UNION ALL
SELECT 'yr_renovated' AS left_column, 'bedrooms' AS right_column, CASE WHEN regr_count(yr_renovated, bedrooms) >= 2 AND regr_sxx(yr_renovated, bedrooms) * regr_syy(yr_renovated, bedrooms) > 0 THEN regr_sxy(yr_renovated, bedrooms) / sqrt(regr_sxx(yr_renovated, bedrooms) * regr_syy(yr_renovated, bedrooms)) END AS r FROM sales
UNION ALL
SELECT 'yr_renovated' AS left_column, 'bathrooms' AS right_column, CASE WHEN regr_count(yr_renovated, bathrooms) >= 2 AND regr_sxx(yr_renovated, bathrooms) * regr_syy(yr_renovated, bathrooms) > 0 THEN regr_sxy(yr_renovated, bathrooms) / sqrt(regr_sxx(yr_renovated, bathrooms) * regr_syy(yr_renovated, bathrooms)) END AS r FROM sales
UNION ALL
SELECT 'yr_renovated' AS left_column, 'sqft_living' AS right_column, CASE WHEN regr_count(yr_renovated, sqft_living) >= 2 AND regr_sxx(yr_renovated, sqft_living) * regr_syy(yr_renovated, sqft_living) > 0 THEN regr_sxy(yr_renovated, sqft_living) / sqrt(regr_sxx(yr_renovated, sqft_living) * regr_syy(yr_renovated, sqft_living)) END AS r FROM sales
UNION ALL
SELECT 'yr_renovated' AS left_column, 'sqft_lot' AS right_column, CASE WHEN regr_count(yr_renovated, sqft_lot) >= 2 AND regr_sxx(yr_renovated, sqft_lot) * regr_syy(yr_renovated, sqft_lot) > 0 THEN regr_sxy(yr_renovated, sqft_lot) / sqrt(regr_sxx(yr_renovated, sqft_lot) * regr_syy(yr_renovated, sqft_lot)) END AS r FROM sales
UNION ALL
SELECT 'yr_renovated' AS left_column, 'floors' AS right_column, CASE WHEN regr_count(yr_renovated, floors) >= 2 AND regr_sxx(yr_renovated, floors) * regr_syy(yr_renovated, floors) > 0 THEN regr_sxy(yr_renovated, floors) / sqrt(regr_sxx(yr_renovated, floors) * regr_syy(yr_renovated, floors)) END AS r FROM sales
UNION ALL
SELECT 'yr_renovated' AS left_column, 'waterfront' AS right_column, CASE WHEN regr_count(yr_renovated, waterfront) >= 2 AND regr_sxx(yr_renovated, waterfront) * regr_syy(yr_renovated, waterfront) > 0 THEN regr_sxy(yr_renovated, waterfront) / sqrt(regr_sxx(yr_renovated, waterfront) * regr_syy(yr_renovated, waterfront)) END AS r FROM sales
UNION ALL
SELECT 'yr_renovated' AS left_column, 'view' AS right_column, CASE WHEN regr_count(yr_renovated, view) >= 2 AND regr_sxx(yr_renovated, view) * regr_syy(yr_renovated, view) > 0 THEN regr_sxy(yr_renovated, view) / sqrt(regr_sxx(yr_renovated, view) * regr_syy(yr_renovated, view)) END AS r FROM sales
UNION ALL
SELECT 'yr_renovated' AS left_column, 'condition' AS right_column, CASE WHEN regr_count(yr_renovated, condition) >= 2 AND regr_sxx(yr_renovated, condition) * regr_syy(yr_renovated, condition) > 0 THEN regr_sxy(yr_renovated, condition) / sqrt(regr_sxx(yr_renovated, condition) * regr_syy(yr_renovated, condition)) END AS r FROM sales
UNION ALL
SELECT 'yr_renovated' AS left_column, 'grade' AS right_column, CASE WHEN regr_count(yr_renovated, grade) >= 2 AND regr_sxx(yr_renovated, grade) * regr_syy(yr_renovated, grade) > 0 THEN regr_sxy(yr_renovated, grade) / sqrt(regr_sxx(yr_renovated, grade) * regr_syy(yr_renovated, grade)) END AS r FROM sales
UNION ALL
SELECT 'yr_renovated' AS left_column, 'sqft_above' AS right_column, CASE WHEN regr_count(yr_renovated, sqft_above) >= 2 AND regr_sxx(yr_renovated, sqft_above) * regr_syy(yr_renovated, sqft_above) > 0 THEN regr_sxy(yr_renovated, sqft_above) / sqrt(regr_sxx(yr_renovated, sqft_above) * regr_syy(yr_renovated, sqft_above)) END AS r FROM sales
UNION ALL
SELECT 'yr_renovated' AS left_column, 'sqft_basement' AS right_column, CASE WHEN regr_count(yr_renovated, sqft_basement) >= 2 AND regr_sxx(yr_renovated, sqft_basement) * regr_syy(yr_renovated, sqft_basement) > 0 THEN regr_sxy(yr_renovated, sqft_basement) / sqrt(regr_sxx(yr_renovated, sqft_basement) * regr_syy(yr_renovated, sqft_basement)) END AS r FROM sales
UNION ALL
SELECT 'yr_renovated' AS left_column, 'yr_built' AS right_column, CASE WHEN regr_count(yr_renovated, yr_built) >= 2 AND regr_sxx(yr_renovated, yr_built) * regr_syy(yr_renovated, yr_built) > 0 THEN regr_sxy(yr_renovated, yr_built) / sqrt(regr_sxx(yr_renovated, yr_built) * regr_syy(yr_renovated, yr_built)) END AS r FROM sales
UNION ALL
SELECT 'yr_renovated' AS left_column, 'yr_renovated' AS right_column, CASE WHEN regr_count(yr_renovated, yr_renovated) >= 2 AND regr_sxx(yr_renovated, yr_renovated) * regr_syy(yr_renovated, yr_renovated) > 0 THEN regr_sxy(yr_renovated, yr_renovated) / sqrt(regr_sxx(yr_renovated, yr_renovated) * regr_syy(yr_renovated, yr_renovated)) END AS r FROM sales
UNION ALL
SELECT 'yr_renovated' AS left_column, 'zipcode' AS right_column, CASE WHEN regr_count(yr_renovated, zipcode) >= 2 AND regr_sxx(yr_renovated, zipcode) * regr_syy(yr_renovated, zipcode) > 0 THEN regr_sxy(yr_renovated, zipcode) / sqrt(regr_sxx(yr_renovated, zipcode) * regr_syy(yr_renovated, zipcode)) END AS r FROM sales
UNION ALL
SELECT 'yr_renovated' AS left_column, 'lat' AS right_column, CASE WHEN regr_count(yr_renovated, lat) >= 2 AND regr_sxx(yr_renovated, lat) * regr_syy(yr_renovated, lat) > 0 THEN regr_sxy(yr_renovated, lat) / sqrt(regr_sxx(yr_renovated, lat) * regr_syy(yr_renovated, lat)) END AS r FROM sales
UNION ALL
SELECT 'yr_renovated' AS left_column, 'long' AS right_column, CASE WHEN regr_count(yr_renovated, long) >= 2 AND regr_sxx(yr_renovated, long) * regr_syy(yr_renovated, long) > 0 THEN regr_sxy(yr_renovated, long) / sqrt(regr_sxx(yr_renovated, long) * regr_syy(yr_renovated, long)) END AS r FROM sales
UNION ALL
SELECT 'yr_renovated' AS left_column, 'sqft_living15' AS right_column, CASE WHEN regr_count(yr_renovated, sqft_living15) >= 2 AND regr_sxx(yr_renovated, sqft_living15) * regr_syy(yr_renovated, sqft_living15) > 0 THEN regr_sxy(yr_renovated, sqft_living15) / sqrt(regr_sxx(yr_renovated, sqft_living15) * regr_syy(yr_renovated, sqft_living15)) END AS r FROM sales
UNION ALL
SELECT 'yr_renovated' AS left_column, 'sqft_lot15' AS right_column, CASE WHEN regr_count(yr_renovated, sqft_lot15) >= 2 AND regr_sxx(yr_renovated, sqft_lot15) * regr_syy(yr_renovated, sqft_lot15) > 0 THEN regr_sxy(yr_renovated, sqft_lot15) / sqrt(regr_sxx(yr_renovated, sqft_lot15) * regr_syy(yr_renovated, sqft_lot15)) END AS r FROM sales
UNION ALL
SELECT 'zipcode' AS left_column, 'price' AS right_column, CASE WHEN regr_count(zipcode, price) >= 2 AND regr_sxx(zipcode, price) * regr_syy(zipcode, price) > 0 THEN regr_sxy(zipcode, price) / sqrt(regr_sxx(zipcode, price) * regr_syy(zipcode, price)) END AS r FROM sales
UNION ALL
SELECT 'zipcode' AS left_column, 'bedrooms' AS right_column, CASE WHEN regr_count(zipcode, bedrooms) >= 2 AND regr_sxx(zipcode, bedrooms) * regr_syy(zipcode, bedrooms) > 0 THEN regr_sxy(zipcode, bedrooms) / sqrt(regr_sxx(zipcode, bedrooms) * regr_syy(zipcode, bedrooms)) END AS r FROM sales
UNION ALL
SELECT 'zipcode' AS left_column, 'bathrooms' AS right_column, CASE WHEN regr_count(zipcode, bathrooms) >= 2 AND regr_sxx(zipcode, bathrooms) * regr_syy(zipcode, bathrooms) > 0 THEN regr_sxy(zipcode, bathrooms) / sqrt(regr_sxx(zipcode, bathrooms) * regr_syy(zipcode, bathrooms)) END AS r FROM sales
UNION ALL
SELECT 'zipcode' AS left_column, 'sqft_living' AS right_column, CASE WHEN regr_count(zipcode, sqft_living) >= 2 AND regr_sxx(zipcode, sqft_living) * regr_syy(zipcode, sqft_living) > 0 THEN regr_sxy(zipcode, sqft_living) / sqrt(regr_sxx(zipcode, sqft_living) * regr_syy(zipcode, sqft_living)) END AS r FROM sales
UNION ALL
SELECT 'zipcode' AS left_column, 'sqft_lot' AS right_column, CASE WHEN regr_count(zipcode, sqft_lot) >= 2 AND regr_sxx(zipcode, sqft_lot) * regr_syy(zipcode, sqft_lot) > 0 THEN regr_sxy(zipcode, sqft_lot) / sqrt(regr_sxx(zipcode, sqft_lot) * regr_syy(zipcode, sqft_lot)) END AS r FROM sales
UNION ALL
SELECT 'zipcode' AS left_column, 'floors' AS right_column, CASE WHEN regr_count(zipcode, floors) >= 2 AND regr_sxx(zipcode, floors) * regr_syy(zipcode, floors) > 0 THEN regr_sxy(zipcode, floors) / sqrt(regr_sxx(zipcode, floors) * regr_syy(zipcode, floors)) END AS r FROM sales
UNION ALL
SELECT 'zipcode' AS left_column, 'waterfront' AS right_column, CASE WHEN regr_count(zipcode, waterfront) >= 2 AND regr_sxx(zipcode, waterfront) * regr_syy(zipcode, waterfront) > 0 THEN regr_sxy(zipcode, waterfront) / sqrt(regr_sxx(zipcode, waterfront) * regr_syy(zipcode, waterfront)) END AS r FROM sales
UNION ALL
SELECT 'zipcode' AS left_column, 'view' AS right_column, CASE WHEN regr_count(zipcode, view) >= 2 AND regr_sxx(zipcode, view) * regr_syy(zipcode, view) > 0 THEN regr_sxy(zipcode, view) / sqrt(regr_sxx(zipcode, view) * regr_syy(zipcode, view)) END AS r FROM sales
UNION ALL
SELECT 'zipcode' AS left_column, 'condition' AS right_column, CASE WHEN regr_count(zipcode, condition) >= 2 AND regr_sxx(zipcode, condition) * regr_syy(zipcode, condition) > 0 THEN regr_sxy(zipcode, condition) / sqrt(regr_sxx(zipcode, condition) * regr_syy(zipcode, condition)) END AS r FROM sales
UNION ALL
SELECT 'zipcode' AS left_column, 'grade' AS right_column, CASE WHEN regr_count(zipcode, grade) >= 2 AND regr_sxx(zipcode, grade) * regr_syy(zipcode, grade) > 0 THEN regr_sxy(zipcode, grade) / sqrt(regr_sxx(zipcode, grade) * regr_syy(zipcode, grade)) END AS r FROM sales
UNION ALL
SELECT 'zipcode' AS left_column, 'sqft_above' AS right_column, CASE WHEN regr_count(zipcode, sqft_above) >= 2 AND regr_sxx(zipcode, sqft_above) * regr_syy(zipcode, sqft_above) > 0 THEN regr_sxy(zipcode, sqft_above) / sqrt(regr_sxx(zipcode, sqft_above) * regr_syy(zipcode, sqft_above)) END AS r FROM sales
UNION ALL
SELECT 'zipcode' AS left_column, 'sqft_basement' AS right_column, CASE WHEN regr_count(zipcode, sqft_basement) >= 2 AND regr_sxx(zipcode, sqft_basement) * regr_syy(zipcode, sqft_basement) > 0 THEN regr_sxy(zipcode, sqft_basement) / sqrt(regr_sxx(zipcode, sqft_basement) * regr_syy(zipcode, sqft_basement)) END AS r FROM sales
UNION ALL
SELECT 'zipcode' AS left_column, 'yr_built' AS right_column, CASE WHEN regr_count(zipcode, yr_built) >= 2 AND regr_sxx(zipcode, yr_built) * regr_syy(zipcode, yr_built) > 0 THEN regr_sxy(zipcode, yr_built) / sqrt(regr_sxx(zipcode, yr_built) * regr_syy(zipcode, yr_built)) END AS r FROM sales
UNION ALL
SELECT 'zipcode' AS left_column, 'yr_renovated' AS right_column, CASE WHEN regr_count(zipcode, yr_renovated) >= 2 AND regr_sxx(zipcode, yr_renovated) * regr_syy(zipcode, yr_renovated) > 0 THEN regr_sxy(zipcode, yr_renovated) / sqrt(regr_sxx(zipcode, yr_renovated) * regr_syy(zipcode, yr_renovated)) END AS r FROM sales
UNION ALL
SELECT 'zipcode' AS left_column, 'zipcode' AS right_column, CASE WHEN regr_count(zipcode, zipcode) >= 2 AND regr_sxx(zipcode, zipcode) * regr_syy(zipcode, zipcode) > 0 THEN regr_sxy(zipcode, zipcode) / sqrt(regr_sxx(zipcode, zipcode) * regr_syy(zipcode, zipcode)) END AS r FROM sales
UNION ALL
SELECT 'zipcode' AS left_column, 'lat' AS right_column, CASE WHEN regr_count(zipcode, lat) >= 2 AND regr_sxx(zipcode, lat) * regr_syy(zipcode, lat) > 0 THEN regr_sxy(zipcode, lat) / sqrt(regr_sxx(zipcode, lat) * regr_syy(zipcode, lat)) END AS r FROM sales
UNION ALL
SELECT 'zipcode' AS left_column, 'long' AS right_column, CASE WHEN regr_count(zipcode, long) >= 2 AND regr_sxx(zipcode, long) * regr_syy(zipcode, long) > 0 THEN regr_sxy(zipcode, long) / sqrt(regr_sxx(zipcode, long) * regr_syy(zipcode, long)) END AS r FROM sales
UNION ALL
SELECT 'zipcode' AS left_column, 'sqft_living15' AS right_column, CASE WHEN regr_count(zipcode, sqft_living15) >= 2 AND regr_sxx(zipcode, sqft_living15) * regr_syy(zipcode, sqft_living15) > 0 THEN regr_sxy(zipcode, sqft_living15) / sqrt(regr_sxx(zipcode, sqft_living15) * regr_syy(zipcode, sqft_living15)) END AS r FROM sales
UNION ALL
SELECT 'zipcode' AS left_column, 'sqft_lot15' AS right_column, CASE WHEN regr_count(zipcode, sqft_lot15) >= 2 AND regr_sxx(zipcode, sqft_lot15) * regr_syy(zipcode, sqft_lot15) > 0 THEN regr_sxy(zipcode, sqft_lot15) / sqrt(regr_sxx(zipcode, sqft_lot15) * regr_syy(zipcode, sqft_lot15)) END AS r FROM sales
UNION ALL
SELECT 'lat' AS left_column, 'price' AS right_column, CASE WHEN regr_count(lat, price) >= 2 AND regr_sxx(lat, price) * regr_syy(lat, price) > 0 THEN regr_sxy(lat, price) / sqrt(regr_sxx(lat, price) * regr_syy(lat, price)) END AS r FROM sales
UNION ALL
SELECT 'lat' AS left_column, 'bedrooms' AS right_column, CASE WHEN regr_count(lat, bedrooms) >= 2 AND regr_sxx(lat, bedrooms) * regr_syy(lat, bedrooms) > 0 THEN regr_sxy(lat, bedrooms) / sqrt(regr_sxx(lat, bedrooms) * regr_syy(lat, bedrooms)) END AS r FROM sales
UNION ALL
SELECT 'lat' AS left_column, 'bathrooms' AS right_column, CASE WHEN regr_count(lat, bathrooms) >= 2 AND regr_sxx(lat, bathrooms) * regr_syy(lat, bathrooms) > 0 THEN regr_sxy(lat, bathrooms) / sqrt(regr_sxx(lat, bathrooms) * regr_syy(lat, bathrooms)) END AS r FROM sales
UNION ALL
SELECT 'lat' AS left_column, 'sqft_living' AS right_column, CASE WHEN regr_count(lat, sqft_living) >= 2 AND regr_sxx(lat, sqft_living) * regr_syy(lat, sqft_living) > 0 THEN regr_sxy(lat, sqft_living) / sqrt(regr_sxx(lat, sqft_living) * regr_syy(lat, sqft_living)) END AS r FROM sales
UNION ALL
SELECT 'lat' AS left_column, 'sqft_lot' AS right_column, CASE WHEN regr_count(lat, sqft_lot) >= 2 AND regr_sxx(lat, sqft_lot) * regr_syy(lat, sqft_lot) > 0 THEN regr_sxy(lat, sqft_lot) / sqrt(regr_sxx(lat, sqft_lot) * regr_syy(lat, sqft_lot)) END AS r FROM sales
UNION ALL
SELECT 'lat' AS left_column, 'floors' AS right_column, CASE WHEN regr_count(lat, floors) >= 2 AND regr_sxx(lat, floors) * regr_syy(lat, floors) > 0 THEN regr_sxy(lat, floors) / sqrt(regr_sxx(lat, floors) * regr_syy(lat, floors)) END AS r FROM sales
UNION ALL
SELECT 'lat' AS left_column, 'waterfront' AS right_column, CASE WHEN regr_count(lat, waterfront) >= 2 AND regr_sxx(lat, waterfront) * regr_syy(lat, waterfront) > 0 THEN regr_sxy(lat, waterfront) / sqrt(regr_sxx(lat, waterfront) * regr_syy(lat, waterfront)) END AS r FROM sales
UNION ALL
SELECT 'lat' AS left_column, 'view' AS right_column, CASE WHEN regr_count(lat, view) >= 2 AND regr_sxx(lat, view) * regr_syy(lat, view) > 0 THEN regr_sxy(lat, view) / sqrt(regr_sxx(lat, view) * regr_syy(lat, view)) END AS r FROM sales
UNION ALL
SELECT 'lat' AS left_column, 'condition' AS right_column, CASE WHEN regr_count(lat, condition) >= 2 AND regr_sxx(lat, condition) * regr_syy(lat, condition) > 0 THEN regr_sxy(lat, condition) / sqrt(regr_sxx(lat, condition) * regr_syy(lat, condition)) END AS r FROM sales
UNION ALL
SELECT 'lat' AS left_column, 'grade' AS right_column, CASE WHEN regr_count(lat, grade) >= 2 AND regr_sxx(lat, grade) * regr_syy(lat, grade) > 0 THEN regr_sxy(lat, grade) / sqrt(regr_sxx(lat, grade) * regr_syy(lat, grade)) END AS r FROM sales
UNION ALL
SELECT 'lat' AS left_column, 'sqft_above' AS right_column, CASE WHEN regr_count(lat, sqft_above) >= 2 AND regr_sxx(lat, sqft_above) * regr_syy(lat, sqft_above) > 0 THEN regr_sxy(lat, sqft_above) / sqrt(regr_sxx(lat, sqft_above) * regr_syy(lat, sqft_above)) END AS r FROM sales
UNION ALL
SELECT 'lat' AS left_column, 'sqft_basement' AS right_column, CASE WHEN regr_count(lat, sqft_basement) >= 2 AND regr_sxx(lat, sqft_basement) * regr_syy(lat, sqft_basement) > 0 THEN regr_sxy(lat, sqft_basement) / sqrt(regr_sxx(lat, sqft_basement) * regr_syy(lat, sqft_basement)) END AS r FROM sales
UNION ALL
SELECT 'lat' AS left_column, 'yr_built' AS right_column, CASE WHEN regr_count(lat, yr_built) >= 2 AND regr_sxx(lat, yr_built) * regr_syy(lat, yr_built) > 0 THEN regr_sxy(lat, yr_built) / sqrt(regr_sxx(lat, yr_built) * regr_syy(lat, yr_built)) END AS r FROM sales
UNION ALL
SELECT 'lat' AS left_column, 'yr_renovated' AS right_column, CASE WHEN regr_count(lat, yr_renovated) >= 2 AND regr_sxx(lat, yr_renovated) * regr_syy(lat, yr_renovated) > 0 THEN regr_sxy(lat, yr_renovated) / sqrt(regr_sxx(lat, yr_renovated) * regr_syy(lat, yr_renovated)) END AS r FROM sales
UNION ALL
SELECT 'lat' AS left_column, 'zipcode' AS right_column, CASE WHEN regr_count(lat, zipcode) >= 2 AND regr_sxx(lat, zipcode) * regr_syy(lat, zipcode) > 0 THEN regr_sxy(lat, zipcode) / sqrt(regr_sxx(lat, zipcode) * regr_syy(lat, zipcode)) END AS r FROM sales
UNION ALL
SELECT 'lat' AS left_column, 'lat' AS right_column, CASE WHEN regr_count(lat, lat) >= 2 AND regr_sxx(lat, lat) * regr_syy(lat, lat) > 0 THEN regr_sxy(lat, lat) / sqrt(regr_sxx(lat, lat) * regr_syy(lat, lat)) END AS r FROM sales
UNION ALL
SELECT 'lat' AS left_column, 'long' AS right_column, CASE WHEN regr_count(lat, long) >= 2 AND regr_sxx(lat, long) * regr_syy(lat, long) > 0 THEN regr_sxy(lat, long) / sqrt(regr_sxx(lat, long) * regr_syy(lat, long)) END AS r FROM sales
UNION ALL
SELECT 'lat' AS left_column, 'sqft_living15' AS right_column, CASE WHEN regr_count(lat, sqft_living15) >= 2 AND regr_sxx(lat, sqft_living15) * regr_syy(lat, sqft_living15) > 0 THEN regr_sxy(lat, sqft_living15) / sqrt(regr_sxx(lat, sqft_living15) * regr_syy(lat, sqft_living15)) END AS r FROM sales
UNION ALL
SELECT 'lat' AS left_column, 'sqft_lot15' AS right_column, CASE WHEN regr_count(lat, sqft_lot15) >= 2 AND regr_sxx(lat, sqft_lot15) * regr_syy(lat, sqft_lot15) > 0 THEN regr_sxy(lat, sqft_lot15) / sqrt(regr_sxx(lat, sqft_lot15) * regr_syy(lat, sqft_lot15)) END AS r FROM sales
UNION ALL
SELECT 'long' AS left_column, 'price' AS right_column, CASE WHEN regr_count(long, price) >= 2 AND regr_sxx(long, price) * regr_syy(long, price) > 0 THEN regr_sxy(long, price) / sqrt(regr_sxx(long, price) * regr_syy(long, price)) END AS r FROM sales
UNION ALL
SELECT 'long' AS left_column, 'bedrooms' AS right_column, CASE WHEN regr_count(long, bedrooms) >= 2 AND regr_sxx(long, bedrooms) * regr_syy(long, bedrooms) > 0 THEN regr_sxy(long, bedrooms) / sqrt(regr_sxx(long, bedrooms) * regr_syy(long, bedrooms)) END AS r FROM sales
UNION ALL
SELECT 'long' AS left_column, 'bathrooms' AS right_column, CASE WHEN regr_count(long, bathrooms) >= 2 AND regr_sxx(long, bathrooms) * regr_syy(long, bathrooms) > 0 THEN regr_sxy(long, bathrooms) / sqrt(regr_sxx(long, bathrooms) * regr_syy(long, bathrooms)) END AS r FROM sales
UNION ALL
SELECT 'long' AS left_column, 'sqft_living' AS right_column, CASE WHEN regr_count(long, sqft_living) >= 2 AND regr_sxx(long, sqft_living) * regr_syy(long, sqft_living) > 0 THEN regr_sxy(long, sqft_living) / sqrt(regr_sxx(long, sqft_living) * regr_syy(long, sqft_living)) END AS r FROM sales
UNION ALL
SELECT 'long' AS left_column, 'sqft_lot' AS right_column, CASE WHEN regr_count(long, sqft_lot) >= 2 AND regr_sxx(long, sqft_lot) * regr_syy(long, sqft_lot) > 0 THEN regr_sxy(long, sqft_lot) / sqrt(regr_sxx(long, sqft_lot) * regr_syy(long, sqft_lot)) END AS r FROM sales
UNION ALL
SELECT 'long' AS left_column, 'floors' AS right_column, CASE WHEN regr_count(long, floors) >= 2 AND regr_sxx(long, floors) * regr_syy(long, floors) > 0 THEN regr_sxy(long, floors) / sqrt(regr_sxx(long, floors) * regr_syy(long, floors)) END AS r FROM sales
UNION ALL
SELECT 'long' AS left_column, 'waterfront' AS right_column, CASE WHEN regr_count(long, waterfront) >= 2 AND regr_sxx(long, waterfront) * regr_syy(long, waterfront) > 0 THEN regr_sxy(long, waterfront) / sqrt(regr_sxx(long, waterfront) * regr_syy(long, waterfront)) END AS r FROM sales
UNION ALL
SELECT 'long' AS left_column, 'view' AS right_column, CASE WHEN regr_count(long, view) >= 2 AND regr_sxx(long, view) * regr_syy(long, view) > 0 THEN regr_sxy(long, view) / sqrt(regr_sxx(long, view) * regr_syy(long, view)) END AS r FROM sales
UNION ALL
SELECT 'long' AS left_column, 'condition' AS right_column, CASE WHEN regr_count(long, condition) >= 2 AND regr_sxx(long, condition) * regr_syy(long, condition) > 0 THEN regr_sxy(long, condition) / sqrt(regr_sxx(long, condition) * regr_syy(long, condition)) END AS r FROM sales
UNION ALL
SELECT 'long' AS left_column, 'grade' AS right_column, CASE WHEN regr_count(long, grade) >= 2 AND regr_sxx(long, grade) * regr_syy(long, grade) > 0 THEN regr_sxy(long, grade) / sqrt(regr_sxx(long, grade) * regr_syy(long, grade)) END AS r FROM sales
UNION ALL
SELECT 'long' AS left_column, 'sqft_above' AS right_column, CASE WHEN regr_count(long, sqft_above) >= 2 AND regr_sxx(long, sqft_above) * regr_syy(long, sqft_above) > 0 THEN regr_sxy(long, sqft_above) / sqrt(regr_sxx(long, sqft_above) * regr_syy(long, sqft_above)) END AS r FROM sales
UNION ALL
SELECT 'long' AS left_column, 'sqft_basement' AS right_column, CASE WHEN regr_count(long, sqft_basement) >= 2 AND regr_sxx(long, sqft_basement) * regr_syy(long, sqft_basement) > 0 THEN regr_sxy(long, sqft_basement) / sqrt(regr_sxx(long, sqft_basement) * regr_syy(long, sqft_basement)) END AS r FROM sales
UNION ALL
SELECT 'long' AS left_column, 'yr_built' AS right_column, CASE WHEN regr_count(long, yr_built) >= 2 AND regr_sxx(long, yr_built) * regr_syy(long, yr_built) > 0 THEN regr_sxy(long, yr_built) / sqrt(regr_sxx(long, yr_built) * regr_syy(long, yr_built)) END AS r FROM sales
UNION ALL
SELECT 'long' AS left_column, 'yr_renovated' AS right_column, CASE WHEN regr_count(long, yr_renovated) >= 2 AND regr_sxx(long, yr_renovated) * regr_syy(long, yr_renovated) > 0 THEN regr_sxy(long, yr_renovated) / sqrt(regr_sxx(long, yr_renovated) * regr_syy(long, yr_renovated)) END AS r FROM sales
UNION ALL
SELECT 'long' AS left_column, 'zipcode' AS right_column, CASE WHEN regr_count(long, zipcode) >= 2 AND regr_sxx(long, zipcode) * regr_syy(long, zipcode) > 0 THEN regr_sxy(long, zipcode) / sqrt(regr_sxx(long, zipcode) * regr_syy(long, zipcode)) END AS r FROM sales
UNION ALL
SELECT 'long' AS left_column, 'lat' AS right_column, CASE WHEN regr_count(long, lat) >= 2 AND regr_sxx(long, lat) * regr_syy(long, lat) > 0 THEN regr_sxy(long, lat) / sqrt(regr_sxx(long, lat) * regr_syy(long, lat)) END AS r FROM sales
UNION ALL
SELECT 'long' AS left_column, 'long' AS right_column, CASE WHEN regr_count(long, long) >= 2 AND regr_sxx(long, long) * regr_syy(long, long) > 0 THEN regr_sxy(long, long) / sqrt(regr_sxx(long, long) * regr_syy(long, long)) END AS r FROM sales
UNION ALL
SELECT 'long' AS left_column, 'sqft_living15' AS right_column, CASE WHEN regr_count(long, sqft_living15) >= 2 AND regr_sxx(long, sqft_living15) * regr_syy(long, sqft_living15) > 0 THEN regr_sxy(long, sqft_living15) / sqrt(regr_sxx(long, sqft_living15) * regr_syy(long, sqft_living15)) END AS r FROM sales
UNION ALL
SELECT 'long' AS left_column, 'sqft_lot15' AS right_column, CASE WHEN regr_count(long, sqft_lot15) >= 2 AND regr_sxx(long, sqft_lot15) * regr_syy(long, sqft_lot15) > 0 THEN regr_sxy(long, sqft_lot15) / sqrt(regr_sxx(long, sqft_lot15) * regr_syy(long, sqft_lot15)) END AS r FROM sales
UNION ALL
SELECT 'sqft_living15' AS left_column, 'price' AS right_column, CASE WHEN regr_count(sqft_living15, price) >= 2 AND regr_sxx(sqft_living15, price) * regr_syy(sqft_living15, price) > 0 THEN regr_sxy(sqft_living15, price) / sqrt(regr_sxx(sqft_living15, price) * regr_syy(sqft_living15, price)) END AS r FROM sales
UNION ALL
SELECT 'sqft_living15' AS left_column, 'bedrooms' AS right_column, CASE WHEN regr_count(sqft_living15, bedrooms) >= 2 AND regr_sxx(sqft_living15, bedrooms) * regr_syy(sqft_living15, bedrooms) > 0 THEN regr_sxy(sqft_living15, bedrooms) / sqrt(regr_sxx(sqft_living15, bedrooms) * regr_syy(sqft_living15, bedrooms)) END AS r FROM sales
UNION ALL
SELECT 'sqft_living15' AS left_column, 'bathrooms' AS right_column, CASE WHEN regr_count(sqft_living15, bathrooms) >= 2 AND regr_sxx(sqft_living15, bathrooms) * regr_syy(sqft_living15, bathrooms) > 0 THEN regr_sxy(sqft_living15, bathrooms) / sqrt(regr_sxx(sqft_living15, bathrooms) * regr_syy(sqft_living15, bathrooms)) END AS r FROM sales
UNION ALL
SELECT 'sqft_living15' AS left_column, 'sqft_living' AS right_column, CASE WHEN regr_count(sqft_living15, sqft_living) >= 2 AND regr_sxx(sqft_living15, sqft_living) * regr_syy(sqft_living15, sqft_living) > 0 THEN regr_sxy(sqft_living15, sqft_living) / sqrt(regr_sxx(sqft_living15, sqft_living) * regr_syy(sqft_living15, sqft_living)) END AS r FROM sales
UNION ALL
SELECT 'sqft_living15' AS left_column, 'sqft_lot' AS right_column, CASE WHEN regr_count(sqft_living15, sqft_lot) >= 2 AND regr_sxx(sqft_living15, sqft_lot) * regr_syy(sqft_living15, sqft_lot) > 0 THEN regr_sxy(sqft_living15, sqft_lot) / sqrt(regr_sxx(sqft_living15, sqft_lot) * regr_syy(sqft_living15, sqft_lot)) END AS r FROM sales
UNION ALL
SELECT 'sqft_living15' AS left_column, 'floors' AS right_column, CASE WHEN regr_count(sqft_living15, floors) >= 2 AND regr_sxx(sqft_living15, floors) * regr_syy(sqft_living15, floors) > 0 THEN regr_sxy(sqft_living15, floors) / sqrt(regr_sxx(sqft_living15, floors) * regr_syy(sqft_living15, floors)) END AS r FROM sales
UNION ALL
SELECT 'sqft_living15' AS left_column, 'waterfront' AS right_column, CASE WHEN regr_count(sqft_living15, waterfront) >= 2 AND regr_sxx(sqft_living15, waterfront) * regr_syy(sqft_living15, waterfront) > 0 THEN regr_sxy(sqft_living15, waterfront) / sqrt(regr_sxx(sqft_living15, waterfront) * regr_syy(sqft_living15, waterfront)) END AS r FROM sales
UNION ALL
SELECT 'sqft_living15' AS left_column, 'view' AS right_column, CASE WHEN regr_count(sqft_living15, view) >= 2 AND regr_sxx(sqft_living15, view) * regr_syy(sqft_living15, view) > 0 THEN regr_sxy(sqft_living15, view) / sqrt(regr_sxx(sqft_living15, view) * regr_syy(sqft_living15, view)) END AS r FROM sales
UNION ALL
SELECT 'sqft_living15' AS left_column, 'condition' AS right_column, CASE WHEN regr_count(sqft_living15, condition) >= 2 AND regr_sxx(sqft_living15, condition) * regr_syy(sqft_living15, condition) > 0 THEN regr_sxy(sqft_living15, condition) / sqrt(regr_sxx(sqft_living15, condition) * regr_syy(sqft_living15, condition)) END AS r FROM sales
UNION ALL
SELECT 'sqft_living15' AS left_column, 'grade' AS right_column, CASE WHEN regr_count(sqft_living15, grade) >= 2 AND regr_sxx(sqft_living15, grade) * regr_syy(sqft_living15, grade) > 0 THEN regr_sxy(sqft_living15, grade) / sqrt(regr_sxx(sqft_living15, grade) * regr_syy(sqft_living15, grade)) END AS r FROM sales
UNION ALL
SELECT 'sqft_living15' AS left_column, 'sqft_above' AS right_column, CASE WHEN regr_count(sqft_living15, sqft_above) >= 2 AND regr_sxx(sqft_living15, sqft_above) * regr_syy(sqft_living15, sqft_above) > 0 THEN regr_sxy(sqft_living15, sqft_above) / sqrt(regr_sxx(sqft_living15, sqft_above) * regr_syy(sqft_living15, sqft_above)) END AS r FROM sales
UNION ALL
SELECT 'sqft_living15' AS left_column, 'sqft_basement' AS right_column, CASE WHEN regr_count(sqft_living15, sqft_basement) >= 2 AND regr_sxx(sqft_living15, sqft_basement) * regr_syy(sqft_living15, sqft_basement) > 0 THEN regr_sxy(sqft_living15, sqft_basement) / sqrt(regr_sxx(sqft_living15, sqft_basement) * regr_syy(sqft_living15, sqft_basement)) END AS r FROM sales
UNION ALL
SELECT 'sqft_living15' AS left_column, 'yr_built' AS right_column, CASE WHEN regr_count(sqft_living15, yr_built) >= 2 AND regr_sxx(sqft_living15, yr_built) * regr_syy(sqft_living15, yr_built) > 0 THEN regr_sxy(sqft_living15, yr_built) / sqrt(regr_sxx(sqft_living15, yr_built) * regr_syy(sqft_living15, yr_built)) END AS r FROM sales
UNION ALL
SELECT 'sqft_living15' AS left_column, 'yr_renovated' AS right_column, CASE WHEN regr_count(sqft_living15, yr_renovated) >= 2 AND regr_sxx(sqft_living15, yr_renovated) * regr_syy(sqft_living15, yr_renovated) > 0 THEN regr_sxy(sqft_living15, yr_renovated) / sqrt(regr_sxx(sqft_living15, yr_renovated) * regr_syy(sqft_living15, yr_renovated)) END AS r FROM sales
UNION ALL
SELECT 'sqft_living15' AS left_column, 'zipcode' AS right_column, CASE WHEN regr_count(sqft_living15, zipcode) >= 2 AND regr_sxx(sqft_living15, zipcode) * regr_syy(sqft_living15, zipcode) > 0 THEN regr_sxy(sqft_living15, zipcode) / sqrt(regr_sxx(sqft_living15, zipcode) * regr_syy(sqft_living15, zipcode)) END AS r FROM sales
UNION ALL
SELECT 'sqft_living15' AS left_column, 'lat' AS right_column, CASE WHEN regr_count(sqft_living15, lat) >= 2 AND regr_sxx(sqft_living15, lat) * regr_syy(sqft_living15, lat) > 0 THEN regr_sxy(sqft_living15, lat) / sqrt(regr_sxx(sqft_living15, lat) * regr_syy(sqft_living15, lat)) END AS r FROM sales
UNION ALL
SELECT 'sqft_living15' AS left_column, 'long' AS right_column, CASE WHEN regr_count(sqft_living15, long) >= 2 AND regr_sxx(sqft_living15, long) * regr_syy(sqft_living15, long) > 0 THEN regr_sxy(sqft_living15, long) / sqrt(regr_sxx(sqft_living15, long) * regr_syy(sqft_living15, long)) END AS r FROM sales
UNION ALL
SELECT 'sqft_living15' AS left_column, 'sqft_living15' AS right_column, CASE WHEN regr_count(sqft_living15, sqft_living15) >= 2 AND regr_sxx(sqft_living15, sqft_living15) * regr_syy(sqft_living15, sqft_living15) > 0 THEN regr_sxy(sqft_living15, sqft_living15) / sqrt(regr_sxx(sqft_living15, sqft_living15) * regr_syy(sqft_living15, sqft_living15)) END AS r FROM sales
UNION ALL
SELECT 'sqft_living15' AS left_column, 'sqft_lot15' AS right_column, CASE WHEN regr_count(sqft_living15, sqft_lot15) >= 2 AND regr_sxx(sqft_living15, sqft_lot15) * regr_syy(sqft_living15, sqft_lot15) > 0 THEN regr_sxy(sqft_living15, sqft_lot15) / sqrt(regr_sxx(sqft_living15, sqft_lot15) * regr_syy(sqft_living15, sqft_lot15)) END AS r FROM sales
UNION ALL
SELECT 'sqft_lot15' AS left_column, 'price' AS right_column, CASE WHEN regr_count(sqft_lot15, price) >= 2 AND regr_sxx(sqft_lot15, price) * regr_syy(sqft_lot15, price) > 0 THEN regr_sxy(sqft_lot15, price) / sqrt(regr_sxx(sqft_lot15, price) * regr_syy(sqft_lot15, price)) END AS r FROM sales
UNION ALL
SELECT 'sqft_lot15' AS left_column, 'bedrooms' AS right_column, CASE WHEN regr_count(sqft_lot15, bedrooms) >= 2 AND regr_sxx(sqft_lot15, bedrooms) * regr_syy(sqft_lot15, bedrooms) > 0 THEN regr_sxy(sqft_lot15, bedrooms) / sqrt(regr_sxx(sqft_lot15, bedrooms) * regr_syy(sqft_lot15, bedrooms)) END AS r FROM sales
UNION ALL
SELECT 'sqft_lot15' AS left_column, 'bathrooms' AS right_column, CASE WHEN regr_count(sqft_lot15, bathrooms) >= 2 AND regr_sxx(sqft_lot15, bathrooms) * regr_syy(sqft_lot15, bathrooms) > 0 THEN regr_sxy(sqft_lot15, bathrooms) / sqrt(regr_sxx(sqft_lot15, bathrooms) * regr_syy(sqft_lot15, bathrooms)) END AS r FROM sales
UNION ALL
SELECT 'sqft_lot15' AS left_column, 'sqft_living' AS right_column, CASE WHEN regr_count(sqft_lot15, sqft_living) >= 2 AND regr_sxx(sqft_lot15, sqft_living) * regr_syy(sqft_lot15, sqft_living) > 0 THEN regr_sxy(sqft_lot15, sqft_living) / sqrt(regr_sxx(sqft_lot15, sqft_living) * regr_syy(sqft_lot15, sqft_living)) END AS r FROM sales
UNION ALL
SELECT 'sqft_lot15' AS left_column, 'sqft_lot' AS right_column, CASE WHEN regr_count(sqft_lot15, sqft_lot) >= 2 AND regr_sxx(sqft_lot15, sqft_lot) * regr_syy(sqft_lot15, sqft_lot) > 0 THEN regr_sxy(sqft_lot15, sqft_lot) / sqrt(regr_sxx(sqft_lot15, sqft_lot) * regr_syy(sqft_lot15, sqft_lot)) END AS r FROM sales
UNION ALL
SELECT 'sqft_lot15' AS left_column, 'floors' AS right_column, CASE WHEN regr_count(sqft_lot15, floors) >= 2 AND regr_sxx(sqft_lot15, floors) * regr_syy(sqft_lot15, floors) > 0 THEN regr_sxy(sqft_lot15, floors) / sqrt(regr_sxx(sqft_lot15, floors) * regr_syy(sqft_lot15, floors)) END AS r FROM sales
UNION ALL
SELECT 'sqft_lot15' AS left_column, 'waterfront' AS right_column, CASE WHEN regr_count(sqft_lot15, waterfront) >= 2 AND regr_sxx(sqft_lot15, waterfront) * regr_syy(sqft_lot15, waterfront) > 0 THEN regr_sxy(sqft_lot15, waterfront) / sqrt(regr_sxx(sqft_lot15, waterfront) * regr_syy(sqft_lot15, waterfront)) END AS r FROM sales
UNION ALL
SELECT 'sqft_lot15' AS left_column, 'view' AS right_column, CASE WHEN regr_count(sqft_lot15, view) >= 2 AND regr_sxx(sqft_lot15, view) * regr_syy(sqft_lot15, view) > 0 THEN regr_sxy(sqft_lot15, view) / sqrt(regr_sxx(sqft_lot15, view) * regr_syy(sqft_lot15, view)) END AS r FROM sales
UNION ALL
SELECT 'sqft_lot15' AS left_column, 'condition' AS right_column, CASE WHEN regr_count(sqft_lot15, condition) >= 2 AND regr_sxx(sqft_lot15, condition) * regr_syy(sqft_lot15, condition) > 0 THEN regr_sxy(sqft_lot15, condition) / sqrt(regr_sxx(sqft_lot15, condition) * regr_syy(sqft_lot15, condition)) END AS r FROM sales
UNION ALL
SELECT 'sqft_lot15' AS left_column, 'grade' AS right_column, CASE WHEN regr_count(sqft_lot15, grade) >= 2 AND regr_sxx(sqft_lot15, grade) * regr_syy(sqft_lot15, grade) > 0 THEN regr_sxy(sqft_lot15, grade) / sqrt(regr_sxx(sqft_lot15, grade) * regr_syy(sqft_lot15, grade)) END AS r FROM sales
UNION ALL
SELECT 'sqft_lot15' AS left_column, 'sqft_above' AS right_column, CASE WHEN regr_count(sqft_lot15, sqft_above) >= 2 AND regr_sxx(sqft_lot15, sqft_above) * regr_syy(sqft_lot15, sqft_above) > 0 THEN regr_sxy(sqft_lot15, sqft_above) / sqrt(regr_sxx(sqft_lot15, sqft_above) * regr_syy(sqft_lot15, sqft_above)) END AS r FROM sales
UNION ALL
SELECT 'sqft_lot15' AS left_column, 'sqft_basement' AS right_column, CASE WHEN regr_count(sqft_lot15, sqft_basement) >= 2 AND regr_sxx(sqft_lot15, sqft_basement) * regr_syy(sqft_lot15, sqft_basement) > 0 THEN regr_sxy(sqft_lot15, sqft_basement) / sqrt(regr_sxx(sqft_lot15, sqft_basement) * regr_syy(sqft_lot15, sqft_basement)) END AS r FROM sales
UNION ALL
SELECT 'sqft_lot15' AS left_column, 'yr_built' AS right_column, CASE WHEN regr_count(sqft_lot15, yr_built) >= 2 AND regr_sxx(sqft_lot15, yr_built) * regr_syy(sqft_lot15, yr_built) > 0 THEN regr_sxy(sqft_lot15, yr_built) / sqrt(regr_sxx(sqft_lot15, yr_built) * regr_syy(sqft_lot15, yr_built)) END AS r FROM sales
UNION ALL
SELECT 'sqft_lot15' AS left_column, 'yr_renovated' AS right_column, CASE WHEN regr_count(sqft_lot15, yr_renovated) >= 2 AND regr_sxx(sqft_lot15, yr_renovated) * regr_syy(sqft_lot15, yr_renovated) > 0 THEN regr_sxy(sqft_lot15, yr_renovated) / sqrt(regr_sxx(sqft_lot15, yr_renovated) * regr_syy(sqft_lot15, yr_renovated)) END AS r FROM sales
UNION ALL
SELECT 'sqft_lot15' AS left_column, 'zipcode' AS right_column, CASE WHEN regr_count(sqft_lot15, zipcode) >= 2 AND regr_sxx(sqft_lot15, zipcode) * regr_syy(sqft_lot15, zipcode) > 0 THEN regr_sxy(sqft_lot15, zipcode) / sqrt(regr_sxx(sqft_lot15, zipcode) * regr_syy(sqft_lot15, zipcode)) END AS r FROM sales
UNION ALL
SELECT 'sqft_lot15' AS left_column, 'lat' AS right_column, CASE WHEN regr_count(sqft_lot15, lat) >= 2 AND regr_sxx(sqft_lot15, lat) * regr_syy(sqft_lot15, lat) > 0 THEN regr_sxy(sqft_lot15, lat) / sqrt(regr_sxx(sqft_lot15, lat) * regr_syy(sqft_lot15, lat)) END AS r FROM sales
UNION ALL
SELECT 'sqft_lot15' AS left_column, 'long' AS right_column, CASE WHEN regr_count(sqft_lot15, long) >= 2 AND regr_sxx(sqft_lot15, long) * regr_syy(sqft_lot15, long) > 0 THEN regr_sxy(sqft_lot15, long) / sqrt(regr_sxx(sqft_lot15, long) * regr_syy(sqft_lot15, long)) END AS r FROM sales
UNION ALL
SELECT 'sqft_lot15' AS left_column, 'sqft_living15' AS right_column, CASE WHEN regr_count(sqft_lot15, sqft_living15) >= 2 AND regr_sxx(sqft_lot15, sqft_living15) * regr_syy(sqft_lot15, sqft_living15) > 0 THEN regr_sxy(sqft_lot15, sqft_living15) / sqrt(regr_sxx(sqft_lot15, sqft_living15) * regr_syy(sqft_lot15, sqft_living15)) END AS r FROM sales
UNION ALL
SELECT 'sqft_lot15' AS left_column, 'sqft_lot15' AS right_column, CASE WHEN regr_count(sqft_lot15, sqft_lot15) >= 2 AND regr_sxx(sqft_lot15, sqft_lot15) * regr_syy(sqft_lot15, sqft_lot15) > 0 THEN regr_sxy(sqft_lot15, sqft_lot15) / sqrt(regr_sxx(sqft_lot15, sqft_lot15) * regr_syy(sqft_lot15, sqft_lot15)) END AS r FROM sales
