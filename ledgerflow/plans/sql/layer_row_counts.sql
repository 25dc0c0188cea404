SELECT 'raw_transactions' AS table_name, (SELECT count(*) FROM raw_transactions) AS row_count
UNION ALL SELECT 'bronze_transactions', (SELECT count(*) FROM bronze_transactions)
UNION ALL SELECT 'silver_transactions', (SELECT count(*) FROM silver)
UNION ALL SELECT 'fact_transactions', (SELECT count(*) FROM silver)
UNION ALL SELECT 'daily_summary',
       (SELECT count(*) FROM (SELECT DISTINCT date_trunc('day', event_timestamp), country, currency FROM silver))
UNION ALL SELECT 'raw_fx_rates_batch', (SELECT count(*) FROM raw_fx)
