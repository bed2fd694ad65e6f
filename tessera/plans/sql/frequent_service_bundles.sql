WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customerID ORDER BY tenure DESC, TotalCharges DESC) AS pick FROM subscribers),
acc AS (SELECT * FROM ranked WHERE pick = 1),
taken AS (
  SELECT customerID, Churn, unnest(['PhoneService', 'MultipleLines', 'OnlineSecurity', 'OnlineBackup', 'DeviceProtection', 'TechSupport',
      'StreamingTV', 'StreamingMovies', InternetService]) AS service,
    unnest([PhoneService = 'Yes', MultipleLines = 'Yes', OnlineSecurity = 'Yes', OnlineBackup = 'Yes', DeviceProtection = 'Yes',
      TechSupport = 'Yes', StreamingTV = 'Yes', StreamingMovies = 'Yes', InternetService IN ('DSL', 'Fiber optic')]) AS has
  FROM acc),
grown AS (
  WITH RECURSIVE bundles AS (
    SELECT customerID, Churn, service AS last, service AS bundle, 1 AS n FROM taken WHERE has
    UNION ALL
    SELECT b.customerID, b.Churn, t.service, b.bundle || ', ' || t.service, n + 1
    FROM bundles b JOIN taken t ON t.customerID = b.customerID AND t.has AND t.service > b.last)
  SELECT * FROM bundles WHERE n >= 2)
SELECT bundle, count(*) AS accounts, count(*) FILTER (Churn = 'Yes') AS churned,
  100.0 * count(*) FILTER (Churn = 'Yes') / count(*) AS churn_percent
FROM grown GROUP BY bundle HAVING count(*) >= 0.05 * (SELECT count(*) FROM acc)
