WITH changed AS (
  SELECT DISTINCT i.change_seq, i.account_id, i.changed_at, i.customer_name IS DISTINCT FROM d.customer_name AS name_changed,
         i.country IS DISTINCT FROM d.country AS country_changed
  FROM account_changes i JOIN account_changes d ON d.change_seq = i.change_seq AND d.action = 'DELETE'
  WHERE i.action = 'INSERT' AND i.is_update
)
SELECT DISTINCT c.change_seq, c.account_id, c.changed_at, c.name_changed, c.country_changed, b.transaction_id, b.event_timestamp
FROM changed c JOIN bronze_transactions b ON b.account_id = c.account_id
  AND b.event_timestamp >= c.changed_at AND b.event_timestamp < c.changed_at + INTERVAL 24 HOUR
WHERE (c.name_changed OR c.country_changed) AND (b.amount > 10000 OR b.is_high_risk_country) AND b.transaction_id IS NOT NULL
