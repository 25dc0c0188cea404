WITH small AS (
  SELECT transaction_id, account_id, currency, event_timestamp AS t, CAST(amount AS DECIMAL(30, 8)) AS amount
  FROM silver WHERE amount <= 10000 AND account_id IS NOT NULL AND event_timestamp IS NOT NULL
), summed AS (
  SELECT a.transaction_id, a.account_id, a.currency, a.t, round(sum(b.amount), 2) AS window_amount
  FROM small a JOIN small b ON a.account_id = b.account_id AND a.currency IS NOT DISTINCT FROM b.currency
    AND b.t <= a.t AND b.t > a.t - INTERVAL 24 HOUR
  GROUP BY ALL
)
SELECT account_id, currency, CAST(t AS DATE) AS event_date, count(*) AS alerts,
       CAST(max(window_amount) AS DOUBLE) AS peak_amount
FROM summed WHERE window_amount > 10000 GROUP BY ALL
