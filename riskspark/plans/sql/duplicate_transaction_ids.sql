-- Transaction ids held by several rows, exact repeats told apart.
SELECT TransactionId, COUNT(*) AS rows,
       COUNT(DISTINCT (BatchId, AccountId, CustomerId, CurrencyCode, CountryCode, ProviderId, ProductId, ProductCategory,
                       ChannelId, Amount, Value, TransactionStartTime, PricingStrategy, FraudResult)) AS distinct_rows,
       COUNT(DISTINCT (BatchId, AccountId, CustomerId, CurrencyCode, CountryCode, ProviderId, ProductId, ProductCategory,
                       ChannelId, Amount, Value, TransactionStartTime, PricingStrategy, FraudResult)) = 1 AS exact_repeat,
       COUNT(DISTINCT CustomerId) AS customers
FROM payment_tx WHERE TransactionId IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2
