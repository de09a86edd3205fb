-- Rows and stored columns of the raw table.
SELECT COUNT(*) AS row_count, CAST(15 AS INTEGER) AS column_count FROM payment_tx
