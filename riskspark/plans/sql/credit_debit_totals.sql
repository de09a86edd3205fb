-- Per-customer debit (positive) and credit (negative) totals and counts.
WITH tx AS (
    SELECT *,
        CASE WHEN regexp_matches(TransactionStartTime, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
             THEN try_cast(regexp_replace(TransactionStartTime, '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) END AS T,
        CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS A
    FROM payment_tx
)
SELECT CustomerId,
       COALESCE(SUM(CASE WHEN A > 0 THEN A END), 0)::DOUBLE AS debit_total,
       COUNT(CASE WHEN A > 0 THEN 1 END) AS debit_count,
       COALESCE(SUM(CASE WHEN A < 0 THEN -A END), 0)::DOUBLE AS credit_total,
       COUNT(CASE WHEN A < 0 THEN 1 END) AS credit_count
FROM tx WHERE CustomerId IS NOT NULL GROUP BY CustomerId
