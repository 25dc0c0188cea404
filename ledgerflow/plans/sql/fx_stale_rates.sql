WITH rates AS (
  SELECT 'primary' AS rate_source, quote_currency, rate_date, rate FROM fx_flat WHERE base_currency = 'EUR'
  UNION SELECT 'backup', quote_currency, rate_date, rate FROM fx_backup_rates WHERE rate IS NOT NULL
), wanted AS (
  SELECT rate_source, currency, amount, CAST(event_timestamp AS DATE) AS d
  FROM silver, (VALUES ('primary'), ('backup')) v(rate_source)
  WHERE event_timestamp IS NOT NULL
), days AS (
  SELECT w.rate_source, w.currency, w.d, count(*) AS n, sum(w.amount) AS amount FROM wanted w GROUP BY ALL
), rated AS (
  SELECT w.rate_source, w.currency, w.n,
         w.amount / CASE WHEN w.currency = 'EUR' THEN 1 ELSE r.rate END AS eur,
         CASE WHEN w.currency = 'EUR' THEN 0 ELSE
           len(list_filter(range(r.rate_date + INTERVAL 1 DAY, w.d + INTERVAL 1 DAY, INTERVAL 1 DAY),
                           lambda x: isodow(x) < 6)) END AS age
  FROM days w ASOF LEFT JOIN rates r
    ON w.rate_source = r.rate_source AND w.currency = r.quote_currency AND w.d >= r.rate_date
)
SELECT rate_source, currency, sum(n)::BIGINT AS transactions, sum(eur) AS total_amount_eur,
       sum(CASE WHEN age > 2 THEN n ELSE 0 END)::BIGINT AS stale_transactions,
       sum(CASE WHEN age > 2 THEN eur ELSE 0.0 END) AS stale_amount_eur, max(age) AS oldest_age
FROM rated WHERE eur IS NOT NULL GROUP BY ALL
