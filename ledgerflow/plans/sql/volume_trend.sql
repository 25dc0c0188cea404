SELECT CAST(event_timestamp AS DATE) AS transaction_date, currency, sum(amount) AS total_volume,
       count(*) AS transaction_count
FROM silver GROUP BY ALL
