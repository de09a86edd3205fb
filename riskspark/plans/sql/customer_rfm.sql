-- Recency to 2025-01-01 (whole days, rounded down), frequency and monetary value.
WITH tx AS (
    SELECT *,
        CASE WHEN regexp_matches(TransactionStartTime, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
             THEN try_cast(regexp_replace(TransactionStartTime, '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) END AS T,
        CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS A
    FROM payment_tx
)
SELECT CustomerId,
       CAST(floor((epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(MAX(T))) / 86400000000.0) AS BIGINT) AS Recency,
       COUNT(TransactionId) AS Frequency,
       COALESCE(SUM(abs(A)), 0)::DOUBLE AS Monetary
FROM tx WHERE CustomerId IS NOT NULL GROUP BY CustomerId
