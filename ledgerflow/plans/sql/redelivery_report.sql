WITH d AS (SELECT DISTINCT sequence_number, partition_id, enqueued_at, transaction_id, account_id, customer_name,
                           amount, currency, country, merchant, is_high_risk_country, event_timestamp, _loaded_at
           FROM bronze_transactions),
o AS (
  SELECT d.*,
         row_number() OVER w AS n,
         first_value(_loaded_at) OVER w AS first_load,
         lag(struct_pack(account_id, customer_name, amount, currency, country, merchant, is_high_risk_country,
                         event_timestamp)) OVER w AS prev
  FROM d WHERE transaction_id IS NOT NULL
  WINDOW w AS (PARTITION BY transaction_id ORDER BY _loaded_at, enqueued_at, sequence_number, partition_id)
), r AS (
  SELECT CAST(_loaded_at AS DATE) AS load_date, count(*) AS redeliveries,
         count(*) FILTER (WHERE prev.account_id IS DISTINCT FROM account_id
                             OR prev.customer_name IS DISTINCT FROM customer_name
                             OR prev.amount IS DISTINCT FROM amount
                             OR prev.currency IS DISTINCT FROM currency
                             OR prev.country IS DISTINCT FROM country
                             OR prev.merchant IS DISTINCT FROM merchant
                             OR prev.is_high_risk_country IS DISTINCT FROM is_high_risk_country
                             OR prev.event_timestamp IS DISTINCT FROM event_timestamp) AS changed_redeliveries,
         count(*) FILTER (WHERE _loaded_at > first_load + INTERVAL 24 HOUR) AS late_redeliveries
  FROM o WHERE n > 1 GROUP BY ALL
)
SELECT c.load_date, c.copies, coalesce(r.redeliveries, 0) AS redeliveries,
       coalesce(r.changed_redeliveries, 0) AS changed_redeliveries,
       coalesce(r.late_redeliveries, 0) AS late_redeliveries
FROM (SELECT CAST(_loaded_at AS DATE) AS load_date, count(*) AS copies FROM d GROUP BY ALL) c
LEFT JOIN r ON r.load_date = c.load_date
