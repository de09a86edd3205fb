-- Full frequency tables with shares of the profiled category columns.
WITH long AS (
    SELECT 'ProductCategory' AS feature, ProductCategory AS value FROM payment_tx
    UNION ALL SELECT 'ChannelId', ChannelId FROM payment_tx
    UNION ALL SELECT 'ProviderId', ProviderId FROM payment_tx
),
c AS (SELECT feature, value, COUNT(*) AS count FROM long WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT feature, value, count, count / SUM(count) OVER (PARTITION BY feature) AS share FROM c
