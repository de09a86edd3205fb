-- A customer lapses after a transaction that no other follows within 30 days, once those days are over.
WITH tx AS (
    SELECT CustomerId,
        CASE WHEN regexp_matches(TransactionStartTime, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
             THEN try_cast(regexp_replace(TransactionStartTime, '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) END AS T
    FROM payment_tx
), times AS (
    SELECT DISTINCT CustomerId, T FROM tx WHERE CustomerId IS NOT NULL AND T IS NOT NULL
), gaps AS (
    SELECT CustomerId, T AS last_time, T + INTERVAL 720 HOUR AS alert_time,
           LEAD(T) OVER (PARTITION BY CustomerId ORDER BY T) AS returned_at
    FROM times
)
SELECT * FROM gaps
WHERE (returned_at IS NULL OR returned_at > alert_time) AND alert_time <= (SELECT MAX(T) FROM tx)
