-- Fifty equal-width bins from min to max, empty bins kept.
WITH tx AS (
    SELECT *,
        CASE WHEN regexp_matches(TransactionStartTime, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
             THEN try_cast(regexp_replace(TransactionStartTime, '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) END AS T,
        CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS A
    FROM payment_tx
),
v AS (SELECT A AS x FROM tx WHERE A IS NOT NULL),
r AS (SELECT CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS lo,
             CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS hi FROM v),
b AS (SELECT CAST(least(floor((x - lo) / (hi - lo) * 50), 49) AS INTEGER) AS bin FROM v, r),
c AS (SELECT bin, COUNT(*) AS n FROM b GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + g.bin * (hi - lo) / 50 AS lower, lo + (g.bin + 1) * (hi - lo) / 50 AS upper,
       COALESCE(c.n, 0) AS count
FROM (SELECT range AS bin FROM range(50)) g CROSS JOIN r LEFT JOIN c ON c.bin = g.bin
WHERE (SELECT COUNT(*) FROM v) > 0
