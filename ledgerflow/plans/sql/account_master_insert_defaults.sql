WITH ins AS (SELECT DISTINCT * FROM account_changes WHERE action = 'INSERT'),
opened AS (
  SELECT account_id, customer_name, country FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY change_seq DESC) AS rn
    FROM ins WHERE account_id IN (SELECT account_id FROM ins WHERE NOT is_update)) WHERE rn = 1
)
SELECT account_id, customer_name, country, updated_at FROM account_master
UNION ALL
SELECT account_id, customer_name, country, TIMESTAMP '2024-04-01 00:00:00' FROM opened
WHERE account_id NOT IN (SELECT account_id FROM account_master)
