-- Per customer: first and latest wall-clock start time, whole days between them (rounded down),
-- distinct active days and the count of rows with a transaction id.
WITH tx AS (
    SELECT *,
        CASE WHEN regexp_matches(TransactionStartTime, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
             THEN try_cast(regexp_replace(TransactionStartTime, '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) END AS T
    FROM payment_tx
), per AS (
    SELECT CustomerId, MIN(T) AS first_transaction_time, MAX(T) AS last_transaction_time,
           COUNT(DISTINCT CAST(T AS DATE)) AS active_days, COUNT(TransactionId) AS transaction_count
    FROM tx WHERE CustomerId IS NOT NULL GROUP BY 1
)
SELECT CustomerId, first_transaction_time, last_transaction_time,
       CAST(floor(epoch_us(last_transaction_time - first_transaction_time) / 86400000000.0) AS BIGINT) AS tenure_days,
       active_days, transaction_count
FROM per
