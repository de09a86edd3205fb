-- Count, mean, sample deviation, min, exact quartiles, max of amounts.
WITH tx AS (
    SELECT *,
        CASE WHEN regexp_matches(TransactionStartTime, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
             THEN try_cast(regexp_replace(TransactionStartTime, '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) END AS T,
        CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS A
    FROM payment_tx
)
SELECT COUNT(A) AS count, AVG(A) AS mean, CASE WHEN COUNT(A) >= 2 THEN STDDEV_SAMP(A) END AS std, MIN(A) AS min,
       quantile_cont(A, 0.25) AS q25, quantile_cont(A, 0.5) AS q50, quantile_cont(A, 0.75) AS q75, MAX(A) AS max
FROM tx
