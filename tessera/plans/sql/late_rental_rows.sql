WITH rows AS (SELECT DISTINCT rental_id, rental_date, return_date, last_update FROM rental),
t AS (SELECT strftime(coalesce(return_date, rental_date), '%Y-%m') AS event_month,
             CAST(floor(date_diff('second', coalesce(return_date, rental_date), last_update) / 86400) AS BIGINT) AS lag
      FROM rows)
SELECT event_month, count(*) AS rows, count(*) FILTER (WHERE lag >= 5) AS late_rows,
       round(count(*) FILTER (WHERE lag >= 5) * 100.0 / count(*), 2) AS late_pct,
       max(lag) AS max_lag_days
FROM t GROUP BY event_month
