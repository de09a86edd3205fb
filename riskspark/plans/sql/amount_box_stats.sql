-- Quartiles, fences, whiskers and outlier count of amounts.
WITH tx AS (
    SELECT *,
        CASE WHEN regexp_matches(TransactionStartTime, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
             THEN try_cast(regexp_replace(TransactionStartTime, '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) END AS T,
        CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS A
    FROM payment_tx
),
v AS (SELECT A AS x FROM tx WHERE A IS NOT NULL),
q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM v),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT q1, median, q3, iqr, lower_fence, upper_fence,
       least((SELECT MIN(x) FROM v WHERE x >= lower_fence), q1) AS lower_whisker,
       greatest((SELECT MAX(x) FROM v WHERE x <= upper_fence), q3) AS upper_whisker,
       (SELECT COUNT(*) FROM v WHERE x < lower_fence OR x > upper_fence) AS outlier_count
FROM f WHERE (SELECT COUNT(*) FROM v) > 0
