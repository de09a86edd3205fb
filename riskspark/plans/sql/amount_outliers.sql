-- Rows beyond the 1.5 IQR fences.
WITH tx AS (
    SELECT *,
        CASE WHEN regexp_matches(TransactionStartTime, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
             THEN try_cast(regexp_replace(TransactionStartTime, '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) END AS T,
        CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS A
    FROM payment_tx
),
q AS (SELECT quantile_cont(A, 0.25) AS q1, quantile_cont(A, 0.75) AS q3 FROM tx WHERE A IS NOT NULL),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT TransactionId, CustomerId, Amount, CASE WHEN A < lf THEN 'low' ELSE 'high' END AS side
FROM tx, f WHERE A < lf OR A > uf
