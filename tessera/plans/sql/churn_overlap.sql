WITH acc AS (SELECT * FROM (SELECT DISTINCT * FROM subscribers)
  QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY tenure DESC, TotalCharges DESC, gender DESC, SeniorCitizen DESC, Partner DESC, Dependents DESC, PhoneService DESC, MultipleLines DESC, InternetService DESC, OnlineSecurity DESC, OnlineBackup DESC, DeviceProtection DESC, TechSupport DESC, StreamingTV DESC, StreamingMovies DESC, Contract DESC, PaperlessBilling DESC, PaymentMethod DESC, MonthlyCharges DESC, Churn DESC) = 1)
SELECT count(*) FILTER (WHERE Churn = 'Yes' AND InternetService = 'Fiber optic') AS churned_fiber,
  count(*) FILTER (WHERE Churn = 'Yes' AND InternetService = 'Fiber optic' AND PaymentMethod = 'Electronic check') AS with_electronic_check,
  count(*) FILTER (WHERE Churn = 'Yes' AND InternetService = 'Fiber optic' AND PaperlessBilling = 'Yes') AS with_paperless
FROM acc
