SELECT CAST(event_timestamp AS DATE) AS transaction_date, count(*) AS total_transactions,
       count(*) FILTER (WHERE is_flagged) AS flagged_transactions,
       (count(*) FILTER (WHERE is_flagged) / count(*))::DOUBLE AS flagged_rate
FROM silver GROUP BY ALL
