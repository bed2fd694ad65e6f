SELECT symbol, count(*) AS occurrences
FROM (SELECT unnest(string_split(description, '')) AS symbol FROM film
      WHERE description IS NOT NULL AND description <> '')
GROUP BY symbol
