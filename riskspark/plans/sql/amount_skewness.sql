-- Population and sample skewness of amounts.
WITH tx AS (
    SELECT *,
        CASE WHEN regexp_matches(TransactionStartTime, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
             THEN try_cast(regexp_replace(TransactionStartTime, '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) END AS T,
        CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS A
    FROM payment_tx
),
m AS (SELECT COUNT(A) AS n, AVG(A) AS mu FROM tx),
c AS (SELECT n, AVG(pow(A - mu, 2)) AS m2, AVG(pow(A - mu, 3)) AS m3 FROM tx, m WHERE A IS NOT NULL GROUP BY n)
SELECT m.n AS n,
       CASE WHEN m.n > 0 AND m2 > 0 THEN m3 / pow(m2, 1.5) END AS skewness_population,
       CASE WHEN m.n >= 3 AND m2 > 0 THEN m3 / pow(m2, 1.5) * sqrt(m.n * (m.n - 1)) / (m.n - 2) END AS skewness_sample
FROM m LEFT JOIN c ON TRUE
