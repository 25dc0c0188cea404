WITH rated AS (
  SELECT s.*, CASE WHEN s.currency = 'EUR' THEN 1.0 ELSE r.rate END AS rate
  FROM silver s ASOF LEFT JOIN (SELECT * FROM fx_flat WHERE base_currency = 'EUR') r
    ON s.currency = r.quote_currency AND CAST(s.event_timestamp AS DATE) >= r.rate_date
), small AS (
  SELECT transaction_id, account_id, currency, event_timestamp AS t, CAST(amount AS DECIMAL(30, 8)) AS amount
  FROM silver WHERE amount <= 10000 AND account_id IS NOT NULL AND event_timestamp IS NOT NULL
), summed AS (
  SELECT a.transaction_id, a.account_id, a.t, round(sum(b.amount), 2) AS window_amount
  FROM small a JOIN small b ON a.account_id = b.account_id AND a.currency IS NOT DISTINCT FROM b.currency
    AND b.t <= a.t AND b.t > a.t - INTERVAL 24 HOUR
  GROUP BY ALL
), hourly AS (
  SELECT account_id, date_trunc('hour', event_timestamp) AS hour_start, count(*) AS n
  FROM silver WHERE event_timestamp IS NOT NULL GROUP BY ALL
), alerts AS (
  SELECT 'flagged' AS rule, account_id, CAST(event_timestamp AS DATE) AS day FROM silver WHERE is_flagged
  UNION ALL
  SELECT 'euro', account_id, CAST(event_timestamp AS DATE) FROM rated WHERE amount / rate > 10000
  UNION ALL
  SELECT 'structuring', account_id, CAST(t AS DATE) FROM summed WHERE window_amount > 10000
  UNION ALL
  SELECT 'velocity', account_id, CAST(hour_start AS DATE)
  FROM (SELECT *, median(n) OVER (PARTITION BY account_id) AS usual FROM hourly) WHERE n > 3 * usual
), dated AS (
  SELECT * FROM alerts WHERE account_id IS NOT NULL AND day IS NOT NULL
), starts AS (
  SELECT account_id, day, coalesce(day - lag(day) OVER (PARTITION BY account_id ORDER BY day) > 7, TRUE) AS opens
  FROM (SELECT DISTINCT account_id, day FROM dated)
), cases AS (
  SELECT account_id, day, count(*) FILTER (WHERE opens) OVER (PARTITION BY account_id ORDER BY day) AS case_no FROM starts
)
SELECT account_id, min(day) AS first_date, max(day) AS last_date,
       count(*) FILTER (WHERE rule = 'flagged') AS flagged_alerts, count(*) FILTER (WHERE rule = 'euro') AS euro_alerts,
       count(*) FILTER (WHERE rule = 'structuring') AS structuring_alerts,
       count(*) FILTER (WHERE rule = 'velocity') AS velocity_alerts, count(DISTINCT rule) AS rules
FROM dated JOIN cases USING (account_id, day) GROUP BY account_id, case_no
