-- Population z-scores of Recency, ln(1+Frequency) and ln(1+Monetary).
WITH tx AS (
    SELECT *,
        CASE WHEN regexp_matches(TransactionStartTime, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
             THEN try_cast(regexp_replace(TransactionStartTime, '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) END AS T,
        CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS A
    FROM payment_tx
),
c AS (SELECT CustomerId,
             CAST(floor((epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(MAX(T))) / 86400000000.0) AS BIGINT) AS Recency,
             ln(1 + COUNT(TransactionId)) AS LogFrequency, ln(1 + COALESCE(SUM(abs(A)), 0)) AS LogMonetary
      FROM tx WHERE CustomerId IS NOT NULL GROUP BY 1),
f AS (SELECT * FROM c WHERE Recency IS NOT NULL),
s AS (SELECT AVG(Recency) AS mr, STDDEV_POP(Recency) AS sr, AVG(LogFrequency) AS mf, STDDEV_POP(LogFrequency) AS sf,
             AVG(LogMonetary) AS mm, STDDEV_POP(LogMonetary) AS sm FROM f)
SELECT CustomerId, Recency, LogFrequency, LogMonetary,
       CASE WHEN sr = 0 THEN 0.0 ELSE (Recency - mr) / sr END AS z_recency,
       CASE WHEN sf = 0 THEN 0.0 ELSE (LogFrequency - mf) / sf END AS z_log_frequency,
       CASE WHEN sm = 0 THEN 0.0 ELSE (LogMonetary - mm) / sm END AS z_log_monetary
FROM f, s
