SELECT transaction_id, amount FROM silver WHERE amount <= 0
