SELECT transaction_id, account_id FROM silver
WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM snapshot)
