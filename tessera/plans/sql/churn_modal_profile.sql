WITH acc AS (SELECT * FROM (SELECT DISTINCT * FROM subscribers)
  QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY tenure DESC, TotalCharges DESC, gender DESC, SeniorCitizen DESC, Partner DESC, Dependents DESC, PhoneService DESC, MultipleLines DESC, InternetService DESC, OnlineSecurity DESC, OnlineBackup DESC, DeviceProtection DESC, TechSupport DESC, StreamingTV DESC, StreamingMovies DESC, Contract DESC, PaperlessBilling DESC, PaymentMethod DESC, MonthlyCharges DESC, Churn DESC) = 1),
m AS (SELECT Churn AS churn, 'PhoneService' AS column_name, PhoneService AS value FROM acc
  UNION ALL SELECT Churn AS churn, 'MultipleLines' AS column_name, MultipleLines AS value FROM acc
  UNION ALL SELECT Churn AS churn, 'InternetService' AS column_name, InternetService AS value FROM acc
  UNION ALL SELECT Churn AS churn, 'OnlineSecurity' AS column_name, OnlineSecurity AS value FROM acc
  UNION ALL SELECT Churn AS churn, 'OnlineBackup' AS column_name, OnlineBackup AS value FROM acc
  UNION ALL SELECT Churn AS churn, 'DeviceProtection' AS column_name, DeviceProtection AS value FROM acc
  UNION ALL SELECT Churn AS churn, 'TechSupport' AS column_name, TechSupport AS value FROM acc
  UNION ALL SELECT Churn AS churn, 'StreamingTV' AS column_name, StreamingTV AS value FROM acc
  UNION ALL SELECT Churn AS churn, 'StreamingMovies' AS column_name, StreamingMovies AS value FROM acc
  UNION ALL SELECT Churn AS churn, 'Contract' AS column_name, Contract AS value FROM acc
  UNION ALL SELECT Churn AS churn, 'PaperlessBilling' AS column_name, PaperlessBilling AS value FROM acc
  UNION ALL SELECT Churn AS churn, 'PaymentMethod' AS column_name, PaymentMethod AS value FROM acc),
c AS (SELECT churn, column_name, value, count(*) AS accounts
      FROM m WHERE value IS NOT NULL GROUP BY 1, 2, 3)
SELECT churn, column_name, value AS mode_value, accounts FROM c
QUALIFY accounts = max(accounts) OVER (PARTITION BY churn, column_name)
