SELECT account_id, currency, count(*) AS transactions, sum(amount) AS total_amount,
       count(*) FILTER (WHERE is_flagged) AS flagged_transactions,
       min(event_timestamp) AS first_event_at, max(event_timestamp) AS last_event_at
FROM silver WHERE account_id IS NOT NULL GROUP BY ALL
