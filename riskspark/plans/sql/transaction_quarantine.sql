-- Rows failing a validation check, with the reasons in check order.
WITH tx AS (
    SELECT *,
        CASE WHEN regexp_matches(TransactionStartTime, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
             THEN try_cast(regexp_replace(TransactionStartTime, '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) END AS T,
        CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS A
    FROM payment_tx
)
SELECT TransactionId, CustomerId, TransactionStartTime, Amount, Value, reasons FROM (
    SELECT *, list_filter([
        CASE WHEN TransactionId IS NULL THEN 'missing_transaction_id' END,
        CASE WHEN CustomerId IS NULL THEN 'missing_customer_id' END,
        CASE WHEN T IS NULL THEN 'bad_start_time' END,
        CASE WHEN A IS NULL THEN 'missing_amount' END,
        CASE WHEN A IS NOT NULL AND NOT isnan(Value) AND Value IS NOT NULL AND Value <> abs(A) THEN 'value_mismatch' END
    ], lambda x: x IS NOT NULL) AS reasons FROM tx
) WHERE len(reasons) > 0
