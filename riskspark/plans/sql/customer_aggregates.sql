-- Per-customer signed total, mean, sample deviation and id count.
WITH tx AS (
    SELECT *,
        CASE WHEN regexp_matches(TransactionStartTime, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
             THEN try_cast(regexp_replace(TransactionStartTime, '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) END AS T,
        CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS A
    FROM payment_tx
)
SELECT CustomerId,
       COALESCE(SUM(A), 0)::DOUBLE AS total_amount,
       AVG(A) AS avg_amount,
       COALESCE(STDDEV_SAMP(A), 0) AS std_amount,
       COUNT(TransactionId) AS transaction_count
FROM tx WHERE CustomerId IS NOT NULL GROUP BY CustomerId
