-- Loaded transactions: start time as wall clock, Value dropped.
WITH tx AS (
    SELECT *,
        CASE WHEN regexp_matches(TransactionStartTime, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
             THEN try_cast(regexp_replace(TransactionStartTime, '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) END AS T,
        CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS A
    FROM payment_tx
)
SELECT TransactionId, BatchId, AccountId, CustomerId, CurrencyCode, CountryCode, ProviderId, ProductId,
       ProductCategory, ChannelId, Amount, T AS TransactionStartTime, PricingStrategy, FraudResult
FROM tx
