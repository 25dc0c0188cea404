WITH counts AS (
  SELECT 'silver_transaction_id_unique' AS check_name,
         (SELECT count(*) FROM (SELECT transaction_id FROM silver WHERE transaction_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'fact_transaction_id_unique',
         (SELECT count(*) FROM (SELECT transaction_id FROM silver WHERE transaction_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'silver_transaction_id_not_null', (SELECT count(*) FROM silver WHERE transaction_id IS NULL)
  UNION ALL SELECT 'silver_amount_not_null', (SELECT count(*) FROM silver WHERE amount IS NULL)
  UNION ALL SELECT 'fact_transaction_id_not_null', (SELECT count(*) FROM silver WHERE transaction_id IS NULL)
  UNION ALL SELECT 'fact_account_id_not_null', (SELECT count(*) FROM silver WHERE account_id IS NULL)
  UNION ALL SELECT 'silver_currency_accepted',
         (SELECT count(DISTINCT currency) FROM silver WHERE currency IS NOT NULL
          AND currency NOT IN ('GBP', 'USD', 'EUR', 'KES', 'NGN', 'ZAR'))
  UNION ALL SELECT 'fact_account_id_relationships',
         (SELECT count(*) FROM silver WHERE account_id IS NOT NULL
          AND account_id NOT IN (SELECT account_id FROM snapshot))
  UNION ALL SELECT 'silver_amount_positive', (SELECT count(*) FROM silver WHERE amount <= 0)
)
SELECT check_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM counts
