WITH cur AS (
  SELECT * FROM rental
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
r AS (SELECT DISTINCT CAST(rental_date AS DATE) AS d FROM cur),
p AS (SELECT DISTINCT CAST(payment_date AS DATE) AS d FROM payment)
SELECT coalesce(r.d, p.d) AS activity_date, r.d IS NOT NULL AS has_rental,
       p.d IS NOT NULL AS has_payment
FROM r FULL JOIN p ON p.d = r.d
