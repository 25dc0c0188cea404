SELECT CAST(event_timestamp AS DATE) AS event_date, count(*) AS total_rows,
       count(*) FILTER (WHERE epoch_us(_loaded_at) - epoch_us(event_timestamp) > 86400000000) AS late_rows,
       floor(max(epoch_us(_loaded_at) - epoch_us(event_timestamp)) / 1000000)::BIGINT AS max_delay_seconds
FROM silver WHERE event_timestamp IS NOT NULL GROUP BY ALL
