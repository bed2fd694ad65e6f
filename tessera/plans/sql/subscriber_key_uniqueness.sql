SELECT customerID, count(*) AS row_count, count(DISTINCT (customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn)) AS distinct_rows
FROM subscribers GROUP BY customerID HAVING count(*) > 1 ORDER BY row_count DESC, customerID
