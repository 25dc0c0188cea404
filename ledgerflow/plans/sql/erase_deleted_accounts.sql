WITH ch AS (SELECT DISTINCT * FROM account_changes),
latest AS (
  SELECT account_id, change_seq, max(customer_name) AS customer_name
  FROM ch WHERE action = 'INSERT' AND (account_id, change_seq) IN
    (SELECT account_id, max(change_seq) FROM ch WHERE action = 'INSERT' GROUP BY account_id)
  GROUP BY ALL
), replica AS (
  SELECT account_id FROM latest UNION SELECT account_id FROM account_master
), removed AS (
  SELECT account_id FROM ch GROUP BY account_id
  HAVING max(change_seq) > coalesce(max(change_seq) FILTER (WHERE action = 'INSERT'), -1)
), source AS (
  SELECT account_id FROM replica WHERE account_id NOT IN (SELECT account_id FROM removed)
), gone AS (
  SELECT DISTINCT lower(trim(account_id, ' ')) AS k FROM replica WHERE account_id IN (SELECT account_id FROM removed)
), ids AS (
  SELECT 'bronze_transactions' AS table_name, account_id FROM bronze_transactions
  UNION ALL SELECT 'silver_transactions', account_id FROM silver
  UNION ALL SELECT 'fact_transactions', account_id FROM silver
  UNION ALL SELECT 'accounts_current', account_id FROM replica
  UNION ALL SELECT 'account_snapshot', account_id FROM snapshot
  UNION ALL SELECT 'raw_transactions', account_id FROM bronze_transactions
), judged AS (
  SELECT table_name, coalesce(lower(trim(account_id, ' ')) IN (SELECT k FROM gone)
                              AND account_id NOT IN (SELECT account_id FROM source), FALSE) AS erased FROM ids
  UNION ALL
  SELECT 'raw_transactions', EXISTS (SELECT 1 FROM gone WHERE contains(lower(CAST(body AS VARCHAR)), k)) FROM typed WHERE j IS NULL
)
SELECT table_name, count(*) AS row_count, count(*) FILTER (WHERE erased) AS erased_rows FROM judged GROUP BY table_name
