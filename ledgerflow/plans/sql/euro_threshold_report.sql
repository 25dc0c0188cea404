WITH rated AS (
  SELECT s.*, CASE WHEN s.currency = 'EUR' THEN 1.0 ELSE r.rate END AS rate
  FROM silver s ASOF LEFT JOIN (SELECT * FROM fx_flat WHERE base_currency = 'EUR') r
    ON s.currency = r.quote_currency AND CAST(s.event_timestamp AS DATE) >= r.rate_date
)
SELECT transaction_id, account_id, event_timestamp, currency, amount, is_flagged, amount / rate AS amount_eur
FROM rated WHERE rate IS NULL OR amount / rate > 10000
