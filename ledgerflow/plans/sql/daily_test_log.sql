WITH schedule AS (
  SELECT unnest(generate_series(TIMESTAMP '2024-01-01 07:00:00', (SELECT max(run_at) FROM runs), INTERVAL 1 DAY)) AS run_at
), spans AS (
  SELECT *, lead(run_at) OVER (PARTITION BY transaction_id ORDER BY run_at) AS replaced FROM heads
), silver_then AS (
  SELECT s.run_at, h.transaction_id, h.account_id, h.currency, h.amount,
         h.account_id IN (SELECT account_id FROM snapshot) AND (SELECT min(valid_from) FROM snapshot v WHERE v.account_id = h.account_id) <= s.run_at AS known
  FROM schedule s JOIN spans h ON h.run_at <= s.run_at AND (h.replaced IS NULL OR h.replaced > s.run_at)
), counted AS (
  SELECT s.run_at, count(t.transaction_id) - count(DISTINCT t.transaction_id) AS repeated, count(*) FILTER (WHERE t.amount <= 0) AS not_positive,
         count(*) FILTER (WHERE t.transaction_id IS NOT NULL AND t.account_id IS NULL) AS no_account,
         count(*) FILTER (WHERE t.account_id IS NOT NULL AND NOT t.known) AS unknown,
         count(DISTINCT t.currency) FILTER (WHERE t.currency NOT IN ('GBP', 'USD', 'EUR', 'KES', 'NGN', 'ZAR')) AS currencies
  FROM schedule s LEFT JOIN silver_then t USING (run_at) GROUP BY s.run_at
), listed AS (
  SELECT run_at, unnest([{'n': 'silver_transaction_id_unique', 'f': repeated}, {'n': 'fact_transaction_id_unique', 'f': repeated},
                         {'n': 'silver_transaction_id_not_null', 'f': 0}, {'n': 'silver_amount_not_null', 'f': 0},
                         {'n': 'fact_transaction_id_not_null', 'f': 0}, {'n': 'silver_amount_positive', 'f': not_positive},
                         {'n': 'fact_account_id_not_null', 'f': no_account}, {'n': 'fact_account_id_relationships', 'f': unknown},
                         {'n': 'silver_currency_accepted', 'f': currencies}]) AS c
  FROM counted
)
SELECT run_at, c.n AS check_name, c.f AS failures, CASE c.f WHEN 0 THEN 'pass' ELSE 'fail' END AS status,
       CASE WHEN max(c.f) OVER (PARTITION BY run_at) > 0 THEN 'failed' ELSE 'succeeded' END AS build_status
FROM listed
