-- Each customer's latest row: latest time, then lowest id.
WITH tx AS (
    SELECT *,
        CASE WHEN regexp_matches(TransactionStartTime, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
             THEN try_cast(regexp_replace(TransactionStartTime, '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) END AS T,
        CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS A
    FROM payment_tx
), latest AS (
    SELECT * FROM (
        SELECT tx.*, ROW_NUMBER() OVER (
            PARTITION BY CustomerId
            ORDER BY T DESC NULLS LAST, TransactionId ASC NULLS LAST, T NULLS FIRST,
                     CurrencyCode NULLS FIRST, CountryCode NULLS FIRST, ProviderId NULLS FIRST,
                     ProductId NULLS FIRST, ProductCategory NULLS FIRST, ChannelId NULLS FIRST,
                     PricingStrategy NULLS FIRST) AS rn
        FROM tx WHERE CustomerId IS NOT NULL
    ) WHERE rn = 1
)
SELECT CustomerId, TransactionId, T AS latest_time, CurrencyCode, CountryCode, ProviderId, ProductId,
       ProductCategory, ChannelId, PricingStrategy
FROM latest
