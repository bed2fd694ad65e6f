WITH acc AS (SELECT * FROM (SELECT DISTINCT * FROM subscribers)
  QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY tenure DESC, TotalCharges DESC, gender DESC, SeniorCitizen DESC, Partner DESC, Dependents DESC, PhoneService DESC, MultipleLines DESC, InternetService DESC, OnlineSecurity DESC, OnlineBackup DESC, DeviceProtection DESC, TechSupport DESC, StreamingTV DESC, StreamingMovies DESC, Contract DESC, PaperlessBilling DESC, PaymentMethod DESC, MonthlyCharges DESC, Churn DESC) = 1),
m AS (SELECT 'gender' AS attribute, CAST(gender AS VARCHAR) AS value, Churn AS churn FROM acc
  UNION ALL SELECT 'SeniorCitizen' AS attribute, CAST(SeniorCitizen AS VARCHAR) AS value, Churn AS churn FROM acc
  UNION ALL SELECT 'Partner' AS attribute, CAST(Partner AS VARCHAR) AS value, Churn AS churn FROM acc
  UNION ALL SELECT 'Dependents' AS attribute, CAST(Dependents AS VARCHAR) AS value, Churn AS churn FROM acc)
SELECT attribute, value, churn, count(*) AS accounts,
       count(*) * 100.0 / (SELECT count(*) FROM acc) AS pct
FROM m GROUP BY 1, 2, 3
