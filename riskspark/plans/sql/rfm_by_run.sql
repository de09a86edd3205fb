-- RFM of every customer as of each scoring run's snapshot.
WITH tx AS (
    SELECT *,
        CASE WHEN regexp_matches(TransactionStartTime, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
             THEN try_cast(regexp_replace(TransactionStartTime, '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) END AS T,
        CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS A
    FROM payment_tx
),
c AS (SELECT CustomerId, MAX(T) AS last_t, COUNT(TransactionId) AS Frequency, COALESCE(SUM(abs(A)), 0)::DOUBLE AS Monetary
      FROM tx WHERE CustomerId IS NOT NULL GROUP BY 1)
SELECT r.run_id, c.CustomerId,
       CAST(floor((epoch_us(CAST(r.snapshot_at AS TIMESTAMP)) - epoch_us(c.last_t)) / 86400000000.0) AS BIGINT) AS Recency,
       c.Frequency, c.Monetary
FROM risk_runs r CROSS JOIN c
