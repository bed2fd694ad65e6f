WITH acc AS (SELECT * FROM (SELECT DISTINCT * FROM subscribers)
  QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY tenure DESC, TotalCharges DESC, gender DESC, SeniorCitizen DESC, Partner DESC, Dependents DESC, PhoneService DESC, MultipleLines DESC, InternetService DESC, OnlineSecurity DESC, OnlineBackup DESC, DeviceProtection DESC, TechSupport DESC, StreamingTV DESC, StreamingMovies DESC, Contract DESC, PaperlessBilling DESC, PaymentMethod DESC, MonthlyCharges DESC, Churn DESC) = 1),
t AS (SELECT CASE
    WHEN InternetService = 'Fiber optic' AND Contract = 'Month-to-month' AND OnlineBackup = 'No' AND OnlineSecurity = 'No' AND DeviceProtection = 'No' AND TechSupport = 'No' THEN 1
    WHEN InternetService = 'Fiber optic' AND Contract = 'Month-to-month' AND OnlineBackup = 'No' AND OnlineSecurity = 'Yes' AND DeviceProtection = 'Yes' AND TechSupport = 'No' THEN 2
    WHEN InternetService = 'Fiber optic' AND Contract = 'One year' AND OnlineBackup = 'Yes' AND OnlineSecurity = 'Yes' AND DeviceProtection = 'Yes' AND TechSupport = 'Yes' THEN 3
    WHEN InternetService = 'DSL' AND Contract = 'Month-to-month' AND OnlineBackup = 'No' AND OnlineSecurity = 'No' AND DeviceProtection = 'No' AND TechSupport = 'No' THEN 4
    WHEN InternetService = 'DSL' AND Contract = 'Month-to-month' AND OnlineBackup = 'No' AND OnlineSecurity = 'Yes' AND DeviceProtection = 'Yes' AND TechSupport = 'No' THEN 5
    WHEN InternetService = 'DSL' AND Contract = 'One year' AND OnlineBackup = 'Yes' AND OnlineSecurity = 'Yes' AND DeviceProtection = 'Yes' AND TechSupport = 'Yes' THEN 6
  END AS cohort, Churn FROM acc),
c AS (SELECT cohort, Churn AS churn, count(*) AS accounts FROM t WHERE cohort IS NOT NULL GROUP BY 1, 2)
SELECT CAST(cohort AS INTEGER) AS cohort, churn, accounts,
       accounts * 100.0 / sum(accounts) OVER (PARTITION BY cohort) AS pct FROM c
