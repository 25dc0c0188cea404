SELECT date_trunc('day', event_timestamp) AS transaction_date, country, currency,
       count(*) AS transaction_count, sum(amount) AS total_amount,
       count(*) FILTER (WHERE is_flagged) AS flagged_count
FROM silver GROUP BY ALL
