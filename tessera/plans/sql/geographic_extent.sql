WITH sales AS (SELECT DISTINCT * FROM houses),
e AS (SELECT min(lat) AS min_lat, max(lat) AS max_lat, min(long) AS min_long, max(long) AS max_long
      FROM sales WHERE lat IS NOT NULL AND long IS NOT NULL)
SELECT min_lat, max_lat, min_long, max_long,
       6371 * acos(greatest(-1.0, least(1.0, sin(radians(min_lat)) * sin(radians(max_lat))
         + cos(radians(min_lat)) * cos(radians(max_lat)) * cos(radians(min_long) - radians(min_long)))))
         AS ns_km,
       6371 * acos(greatest(-1.0, least(1.0, sin(radians(47.0)) * sin(radians(47.0))
         + cos(radians(47.0)) * cos(radians(47.0)) * cos(radians(max_long) - radians(min_long)))))
         AS ew_km
FROM e
