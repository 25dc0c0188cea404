SELECT run_at, CAST(event_timestamp AS DATE) AS event_date, count(*) AS changed_rows
FROM heads
WHERE event_timestamp IS NOT NULL AND CAST(event_timestamp AS DATE) < CAST(run_at AS DATE) - 1
GROUP BY ALL
