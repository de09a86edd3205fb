-- Per customer and currency (null currency as its own group): id count, signed and
-- absolute totals, debits and credits, with NaN amounts counted as missing.
WITH tx AS (
    SELECT *, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS A
    FROM payment_tx
)
SELECT CustomerId, CurrencyCode,
       COUNT(TransactionId) AS transaction_count,
       COALESCE(SUM(A), 0)::DOUBLE AS total_amount,
       COALESCE(SUM(abs(A)), 0)::DOUBLE AS monetary,
       COALESCE(SUM(CASE WHEN A > 0 THEN A END), 0)::DOUBLE AS debit_total,
       COALESCE(SUM(CASE WHEN A < 0 THEN -A END), 0)::DOUBLE AS credit_total
FROM tx WHERE CustomerId IS NOT NULL GROUP BY 1, 2
