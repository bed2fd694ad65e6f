WITH acc AS (SELECT * FROM (SELECT DISTINCT * FROM subscribers)
  QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY tenure DESC, TotalCharges DESC, gender DESC, SeniorCitizen DESC, Partner DESC, Dependents DESC, PhoneService DESC, MultipleLines DESC, InternetService DESC, OnlineSecurity DESC, OnlineBackup DESC, DeviceProtection DESC, TechSupport DESC, StreamingTV DESC, StreamingMovies DESC, Contract DESC, PaperlessBilling DESC, PaymentMethod DESC, MonthlyCharges DESC, Churn DESC) = 1)
SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, CASE WHEN regexp_replace(TotalCharges, '^\s+|\s+$', '', 'g') = '' THEN tenure * MonthlyCharges WHEN regexp_matches(regexp_replace(TotalCharges, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CASE WHEN CAST(regexp_replace(TotalCharges, '^\s+|\s+$', '', 'g') AS DOUBLE) = 0 THEN tenure * MonthlyCharges ELSE CAST(regexp_replace(TotalCharges, '^\s+|\s+$', '', 'g') AS DOUBLE) END END AS TotalCharges, Churn FROM acc
