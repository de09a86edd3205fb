-- Ten most frequent values of each profiled category column.
WITH long AS (
    SELECT 'ProductCategory' AS feature, ProductCategory AS value FROM payment_tx
    UNION ALL SELECT 'ChannelId', ChannelId FROM payment_tx
    UNION ALL SELECT 'ProviderId', ProviderId FROM payment_tx
),
c AS (SELECT feature, value, COUNT(*) AS count FROM long WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT feature, value, count, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY feature ORDER BY count DESC, value ASC) AS rank FROM c
) WHERE rank <= 10
