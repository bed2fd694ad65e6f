WITH acc AS (SELECT * FROM (SELECT DISTINCT * FROM subscribers)
  QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY tenure DESC, TotalCharges DESC, gender DESC, SeniorCitizen DESC, Partner DESC, Dependents DESC, PhoneService DESC, MultipleLines DESC, InternetService DESC, OnlineSecurity DESC, OnlineBackup DESC, DeviceProtection DESC, TechSupport DESC, StreamingTV DESC, StreamingMovies DESC, Contract DESC, PaperlessBilling DESC, PaymentMethod DESC, MonthlyCharges DESC, Churn DESC) = 1),
t AS (SELECT Churn AS churn, CAST(tenure AS DOUBLE) AS tenure, MonthlyCharges,
             CASE WHEN regexp_replace(TotalCharges, '^\s+|\s+$', '', 'g') = '' THEN tenure * MonthlyCharges WHEN regexp_matches(regexp_replace(TotalCharges, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CASE WHEN CAST(regexp_replace(TotalCharges, '^\s+|\s+$', '', 'g') AS DOUBLE) = 0 THEN tenure * MonthlyCharges ELSE CAST(regexp_replace(TotalCharges, '^\s+|\s+$', '', 'g') AS DOUBLE) END END AS total FROM acc),
m AS (SELECT churn, 'tenure' AS column_name, tenure AS v FROM t
      UNION ALL SELECT churn, 'MonthlyCharges', MonthlyCharges FROM t
      UNION ALL SELECT churn, 'TotalCharges', total FROM t)
SELECT churn, column_name, avg(v) AS mean, median(v) AS median, max(v) AS max, min(v) AS min
FROM m GROUP BY 1, 2
