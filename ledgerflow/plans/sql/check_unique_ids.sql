SELECT transaction_id, count(*) AS occurrences FROM bronze_transactions
WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
