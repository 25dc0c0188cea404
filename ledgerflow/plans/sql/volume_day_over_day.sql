SELECT g.transaction_date, g.currency, v.volume, p.volume AS prior_day_volume,
       CASE WHEN p.volume IS NULL OR p.volume = 0 THEN 0.0
            ELSE (coalesce(v.volume, 0) - p.volume) / p.volume END AS dod_change
FROM (SELECT CAST(d AS DATE) AS transaction_date, c.currency
      FROM (SELECT unnest(generate_series(min(CAST(event_timestamp AS DATE)), max(CAST(event_timestamp AS DATE)),
                                          INTERVAL 1 DAY)) AS d FROM silver) s,
           (SELECT DISTINCT currency FROM silver WHERE event_timestamp IS NOT NULL) c) g
LEFT JOIN (SELECT CAST(event_timestamp AS DATE) AS day, currency, sum(amount) AS volume
           FROM silver WHERE event_timestamp IS NOT NULL GROUP BY ALL) v
  ON v.day = g.transaction_date AND v.currency IS NOT DISTINCT FROM g.currency
LEFT JOIN (SELECT CAST(event_timestamp AS DATE) AS day, currency, sum(amount) AS volume
           FROM silver WHERE event_timestamp IS NOT NULL GROUP BY ALL) p
  ON p.day = g.transaction_date - 1 AND p.currency IS NOT DISTINCT FROM g.currency
