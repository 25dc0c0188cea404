SELECT transaction_id FROM silver WHERE account_id IS NULL
