-- Gaussian kernel density on 200 grid points with Scott's bandwidth.
WITH tx AS (
    SELECT *,
        CASE WHEN regexp_matches(TransactionStartTime, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
             THEN try_cast(regexp_replace(TransactionStartTime, '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) END AS T,
        CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS A
    FROM payment_tx
),
v AS (SELECT A AS x FROM tx WHERE A IS NOT NULL),
s AS (SELECT MIN(x) AS lo, MAX(x) AS hi, COUNT(*) AS n, STDDEV_SAMP(x) AS sd,
             STDDEV_SAMP(x) * pow(COUNT(*), -0.2) AS h FROM v),
g AS (SELECT range AS point FROM range(200)),
d AS (
    SELECT g.point, lo + g.point * (hi - lo) / 199 AS gx,
           SUM(exp(-pow(((lo + g.point * (hi - lo) / 199) - x) / h, 2) / 2) / sqrt(2 * pi())) / (n * h) AS density,
           n, hi, lo
    FROM g CROSS JOIN s CROSS JOIN v
    WHERE s.n >= 2 AND s.sd > 0
    GROUP BY g.point, lo, hi, n, h
)
SELECT CAST(point AS INTEGER) AS point, CASE WHEN point = 199 THEN hi ELSE gx END AS x, density,
       density * n * (hi - lo) / 50 AS scaled_count
FROM d
