-- Share of rows per fraud outcome.
WITH c AS (SELECT FraudResult, COUNT(*) AS rows FROM payment_tx WHERE FraudResult IS NOT NULL GROUP BY 1)
SELECT FraudResult, rows, rows / SUM(rows) OVER () AS share FROM c
