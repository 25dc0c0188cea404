WITH hourly AS (
  SELECT account_id, date_trunc('hour', event_timestamp) AS hour_start, count(*) AS transactions
  FROM silver WHERE account_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY ALL
)
SELECT account_id, hour_start, transactions, median_count
FROM hourly JOIN (SELECT account_id, median(transactions) AS median_count FROM hourly GROUP BY account_id)
  USING (account_id)
WHERE transactions > 3 * median_count
