-- Rows per product, most frequent first.
WITH c AS (SELECT ProductId, COUNT(*) AS count FROM payment_tx WHERE ProductId IS NOT NULL GROUP BY 1)
SELECT ProductId, count, ROW_NUMBER() OVER (ORDER BY count DESC, ProductId ASC) AS position FROM c
