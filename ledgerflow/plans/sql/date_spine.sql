SELECT CAST(d AS DATE) AS calendar_date, CAST(isodow(d) AS INTEGER) AS day_of_week,
       CAST(d AS DATE) IN (SELECT CAST(event_timestamp AS DATE) FROM silver WHERE event_timestamp IS NOT NULL)
         AS has_transactions
FROM (SELECT unnest(generate_series(min(CAST(event_timestamp AS DATE)), max(CAST(event_timestamp AS DATE)),
                                    INTERVAL 1 DAY)) AS d FROM silver)
