-- Customer aggregates, RFM and latest attributes at 2025-01-01.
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
),
agg AS (
    SELECT CustomerId,
           COALESCE(SUM(A), 0)::DOUBLE AS total_amount,
           AVG(A) AS avg_amount,
           COALESCE(STDDEV_SAMP(A), 0) AS std_amount,
           COUNT(TransactionId) AS transaction_count,
           CAST(floor((epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(MAX(T))) / 86400000000.0) AS BIGINT) AS Recency,
           COUNT(TransactionId) AS Frequency,
           COALESCE(SUM(abs(A)), 0)::DOUBLE AS Monetary
    FROM tx WHERE CustomerId IS NOT NULL GROUP BY CustomerId
)
SELECT agg.*, latest.CurrencyCode, latest.CountryCode, latest.ProviderId, latest.ProductId,
       latest.ProductCategory, latest.ChannelId, latest.PricingStrategy
FROM agg JOIN latest USING (CustomerId)
