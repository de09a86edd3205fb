-- Hour, day of month, month and year of the wall-clock start time.
WITH tx AS (
    SELECT *,
        CASE WHEN regexp_matches(TransactionStartTime, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
             THEN try_cast(regexp_replace(TransactionStartTime, '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) END AS T,
        CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS A
    FROM payment_tx
)
SELECT TransactionId, CustomerId, T AS TransactionStartTime,
       CAST(hour(T) AS INTEGER) AS TransactionHour, CAST(day(T) AS INTEGER) AS TransactionDay,
       CAST(month(T) AS INTEGER) AS TransactionMonth, CAST(year(T) AS INTEGER) AS TransactionYear
FROM tx
