SELECT sequence_number, partition_id, transaction_id, country, is_high_risk_country,
       coalesce(country = 'Nigeria', FALSE) AS derived_flag
FROM bronze_transactions
WHERE is_high_risk_country IS NULL OR is_high_risk_country <> coalesce(country = 'Nigeria', FALSE)
