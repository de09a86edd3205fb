-- Activity per wall-clock hour.
WITH tx AS (
    SELECT *,
        CASE WHEN regexp_matches(TransactionStartTime, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
             THEN try_cast(regexp_replace(TransactionStartTime, '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) END AS T,
        CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS A
    FROM payment_tx
)
SELECT CAST(hour(T) AS INTEGER) AS TransactionHour, COUNT(*) AS transactions,
       COALESCE(SUM(A), 0)::DOUBLE AS total_amount, COALESCE(SUM(abs(A)), 0)::DOUBLE AS monetary,
       COUNT(CASE WHEN FraudResult = 1 THEN 1 END) AS frauds
FROM tx WHERE T IS NOT NULL GROUP BY 1
