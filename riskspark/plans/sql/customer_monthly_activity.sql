-- Per customer and calendar month: id count, signed and absolute totals.
WITH tx AS (
    SELECT *,
        CASE WHEN regexp_matches(TransactionStartTime, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
             THEN try_cast(regexp_replace(TransactionStartTime, '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) END AS T,
        CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS A
    FROM payment_tx
)
SELECT CustomerId, CAST(year(T) AS INTEGER) AS TransactionYear, CAST(month(T) AS INTEGER) AS TransactionMonth,
       COUNT(TransactionId) AS transaction_count,
       COALESCE(SUM(A), 0)::DOUBLE AS total_amount,
       COALESCE(SUM(abs(A)), 0)::DOUBLE AS monetary
FROM tx WHERE CustomerId IS NOT NULL AND T IS NOT NULL GROUP BY 1, 2, 3
