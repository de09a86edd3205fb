-- Integer codes as decimal text.
SELECT TransactionId, CAST(CountryCode AS VARCHAR) AS CountryCode, CAST(PricingStrategy AS VARCHAR) AS PricingStrategy
FROM payment_tx
