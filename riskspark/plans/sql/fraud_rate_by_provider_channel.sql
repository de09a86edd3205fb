-- Counts, fraud rate and amount per provider and channel.
WITH tx AS (
    SELECT *,
        CASE WHEN regexp_matches(TransactionStartTime, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
             THEN try_cast(regexp_replace(TransactionStartTime, '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) END AS T,
        CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS A
    FROM payment_tx
)
SELECT ProviderId, ChannelId, COUNT(*) AS transactions, COUNT(FraudResult) AS labelled,
       COUNT(CASE WHEN FraudResult = 1 THEN 1 END) AS frauds,
       CASE WHEN COUNT(FraudResult) > 0 THEN COUNT(CASE WHEN FraudResult = 1 THEN 1 END) / COUNT(FraudResult) END AS fraud_rate,
       COALESCE(SUM(A), 0)::DOUBLE AS total_amount
FROM tx WHERE ProviderId IS NOT NULL AND ChannelId IS NOT NULL GROUP BY 1, 2
