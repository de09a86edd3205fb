-- Signed log of each amount and its population z-score.
WITH tx AS (
    SELECT *,
        CASE WHEN regexp_matches(TransactionStartTime, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
             THEN try_cast(regexp_replace(TransactionStartTime, '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) END AS T,
        CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS A
    FROM payment_tx
),
l AS (SELECT TransactionId, Amount, sign(A) * ln(1 + abs(A)) AS log_amount FROM tx),
s AS (SELECT AVG(log_amount) AS mu, STDDEV_POP(log_amount) AS sd FROM l)
SELECT TransactionId, Amount, log_amount,
       CASE WHEN log_amount IS NULL THEN NULL WHEN sd = 0 THEN 0.0 ELSE (log_amount - mu) / sd END AS z_log_amount
FROM l, s
