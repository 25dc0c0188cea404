SELECT coalesce(max(_loaded_at), TIMESTAMP '1900-01-01 00:00:00') AS high_water_mark FROM raw_transactions
