-- How often Value differs from the absolute Amount.
WITH t AS (
    SELECT CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS a,
           CASE WHEN isnan(Value) THEN NULL ELSE Value END AS v FROM payment_tx
)
SELECT COUNT(CASE WHEN a IS NOT NULL AND v IS NOT NULL THEN 1 END) AS checked_rows,
       COUNT(CASE WHEN a IS NOT NULL AND v IS NOT NULL AND v <> abs(a) THEN 1 END) AS mismatched_rows,
       COUNT(CASE WHEN a IS NOT NULL AND v IS NULL THEN 1 END) AS value_missing_rows,
       CASE WHEN COUNT(CASE WHEN a IS NOT NULL AND v IS NOT NULL THEN 1 END) > 0 THEN
           COUNT(CASE WHEN a IS NOT NULL AND v IS NOT NULL AND v <> abs(a) THEN 1 END)
           / COUNT(CASE WHEN a IS NOT NULL AND v IS NOT NULL THEN 1 END) END AS mismatch_share
FROM t
