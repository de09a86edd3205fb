-- What each customer's strictly earlier transactions add up to, over all time and over 30 days.
WITH tx AS (
    SELECT *,
        CASE WHEN regexp_matches(TransactionStartTime, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
             THEN try_cast(regexp_replace(TransactionStartTime, '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) END AS T,
        abs(CASE WHEN isnan(Amount) THEN NULL ELSE Amount END) AS A
    FROM payment_tx
)
SELECT TransactionId, CustomerId, T AS start_time, Amount,
       COUNT(TransactionId) OVER earlier AS prior_transactions,
       COALESCE(SUM(A) OVER earlier, 0)::DOUBLE AS prior_monetary,
       COUNT(TransactionId) OVER month AS transactions_30d,
       COALESCE(SUM(A) OVER month, 0)::DOUBLE AS monetary_30d,
       CAST(floor((epoch_us(T) - epoch_us(MAX(T) OVER earlier)) / 1000000.0) AS BIGINT) AS seconds_since_previous
FROM tx WHERE CustomerId IS NOT NULL AND T IS NOT NULL
WINDOW earlier AS (PARTITION BY CustomerId ORDER BY T RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       month AS (PARTITION BY CustomerId ORDER BY T RANGE BETWEEN INTERVAL 720 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
