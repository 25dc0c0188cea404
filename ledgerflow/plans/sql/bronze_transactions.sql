SELECT sequence_number, partition_id, enqueued_at, transaction_id, account_id, customer_name, amount, currency,
       country, merchant, is_high_risk_country, event_timestamp, _loaded_at
FROM bronze_transactions
