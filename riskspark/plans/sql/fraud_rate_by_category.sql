-- Fraud rate per product category.
SELECT ProductCategory, COUNT(*) AS transactions, COUNT(CASE WHEN FraudResult = 1 THEN 1 END) AS frauds,
       COUNT(CASE WHEN FraudResult = 1 THEN 1 END) / COUNT(*) AS fraud_rate
FROM payment_tx WHERE ProductCategory IS NOT NULL AND FraudResult IS NOT NULL GROUP BY 1
