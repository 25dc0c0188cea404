WITH daily AS (
  SELECT CAST(event_timestamp AS DATE) AS event_date, currency, count(*) AS transactions, sum(amount) AS total_amount
  FROM silver WHERE event_timestamp IS NOT NULL GROUP BY ALL
), eur AS (SELECT quote_currency, rate_date, rate FROM fx_flat WHERE base_currency = 'EUR'),
rated AS (
  SELECT d.*, CASE WHEN d.currency = 'EUR' THEN 1.0 ELSE
           (SELECT e.rate FROM eur e WHERE e.quote_currency = d.currency AND e.rate_date <= d.event_date
            ORDER BY e.rate_date DESC LIMIT 1) END AS rate
  FROM daily d
)
SELECT event_date, currency, transactions, total_amount, total_amount / rate AS total_amount_eur,
       CASE WHEN rate IS NULL THEN transactions ELSE 0 END AS unconverted
FROM rated
