SELECT p.base_currency, CAST(d AS DATE) AS rate_date, p.quote_currency
FROM (SELECT DISTINCT base_currency, quote_currency FROM fx_flat) p,
     (SELECT unnest(generate_series(min(rate_date), max(rate_date), INTERVAL 1 DAY)) AS d FROM fx_flat) c
WHERE isodow(d) <= 5
  AND NOT EXISTS (SELECT 1 FROM fx_flat f WHERE f.base_currency = p.base_currency
                  AND f.quote_currency = p.quote_currency AND f.rate_date = CAST(d AS DATE))
