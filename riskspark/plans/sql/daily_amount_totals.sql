-- Daily counts, debit and credit totals and active customers.
WITH tx AS (
    SELECT *,
        CASE WHEN regexp_matches(TransactionStartTime, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
             THEN try_cast(regexp_replace(TransactionStartTime, '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) END AS T,
        CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS A
    FROM payment_tx
)
SELECT CAST(T AS DATE) AS day, COUNT(*) AS transactions,
       COALESCE(SUM(CASE WHEN A > 0 THEN A END), 0)::DOUBLE AS debit_total,
       COALESCE(SUM(CASE WHEN A < 0 THEN -A END), 0)::DOUBLE AS credit_total,
       COUNT(DISTINCT CustomerId) AS customers
FROM tx WHERE T IS NOT NULL GROUP BY 1
