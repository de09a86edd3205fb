-- Kaplan-Meier estimate per first channel; a customer has lapsed after 30 days without a transaction.
WITH tx AS (
    SELECT *,
        CASE WHEN regexp_matches(TransactionStartTime, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
             THEN try_cast(regexp_replace(TransactionStartTime, '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) END AS T
    FROM payment_tx WHERE CustomerId IS NOT NULL
), spans AS (
    SELECT CustomerId, MIN(T) AS first_time, MAX(T) AS last_time FROM tx WHERE T IS NOT NULL GROUP BY CustomerId
), customers AS (
    SELECT (SELECT MIN(ChannelId) FROM tx WHERE tx.CustomerId = spans.CustomerId AND tx.T = spans.first_time) AS ChannelId,
           CAST(floor((epoch_us(last_time) - epoch_us(first_time)) / 86400000000.0) AS BIGINT) AS day,
           floor((epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(last_time)) / 86400000000.0) >= 30 AS lapsed
    FROM spans
), days AS (
    SELECT ChannelId, day, COUNT(*) FILTER (lapsed) AS lapsed, COUNT(*) FILTER (NOT lapsed) AS censored
    FROM customers GROUP BY ChannelId, day
), risk AS (
    SELECT *, CAST(SUM(lapsed + censored) OVER (PARTITION BY ChannelId ORDER BY day DESC) AS BIGINT) AS at_risk FROM days
)
SELECT ChannelId, day, at_risk, lapsed, censored,
       product(1 - lapsed / at_risk) OVER (PARTITION BY ChannelId ORDER BY day) AS survival
FROM risk
