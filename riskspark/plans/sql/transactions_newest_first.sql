-- All rows newest first with their position.
WITH tx AS (
    SELECT *,
        CASE WHEN regexp_matches(TransactionStartTime, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
             THEN try_cast(regexp_replace(TransactionStartTime, '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) END AS T,
        CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS A
    FROM payment_tx
)
SELECT ROW_NUMBER() OVER (ORDER BY T DESC NULLS LAST, TransactionId ASC NULLS LAST, CustomerId ASC NULLS LAST, Amount ASC NULLS LAST) AS position,
       TransactionId, CustomerId, T AS start_time, Amount
FROM tx
