-- First five rows by id, start-time text and amount.
SELECT * FROM payment_tx
ORDER BY TransactionId ASC NULLS LAST, TransactionStartTime ASC NULLS LAST, Amount ASC NULLS LAST
LIMIT 5
