SELECT id, date, price, lat, long FROM houses
QUALIFY row_number() OVER (PARTITION BY id ORDER BY date) = 1
