SELECT 'bronze_transactions' AS table_name, (SELECT count(*) FROM bronze_transactions) AS row_count
UNION ALL SELECT 'silver_transactions', (SELECT count(*) FROM silver)
UNION ALL SELECT 'account_snapshot', (SELECT count(*) FROM snapshot)
UNION ALL SELECT 'fact_transactions', (SELECT count(*) FROM silver)
UNION ALL SELECT 'daily_summary',
       (SELECT count(*) FROM (SELECT DISTINCT date_trunc('day', event_timestamp), country, currency FROM silver))
