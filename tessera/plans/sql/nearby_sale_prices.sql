WITH sales AS (SELECT DISTINCT id, "date", price, lat, long FROM houses),
pairs AS (
  SELECT a.id, a."date", b.price
  FROM sales a JOIN sales b ON (a.id <> b.id OR a."date" <> b."date") AND abs(a.lat - b.lat) < 0.01 AND a.long + b.long IS NOT NULL
  WHERE 6371 * acos(greatest(-1, least(1, sin(radians(a.lat)) * sin(radians(b.lat))
        + cos(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(b.long - a.long))))) < 1),
near AS (SELECT id, "date", count(*) AS n, avg(price) AS mean FROM pairs GROUP BY id, "date")
SELECT s.id, s."date", s.price, coalesce(n, 0) AS neighbours, mean AS mean_price_near, s.price / mean AS price_ratio
FROM sales s LEFT JOIN near USING (id, "date")
