SELECT transaction_id, account_id, customer_name, amount, currency, country, merchant, is_high_risk_country,
       event_timestamp, _loaded_at, (amount > 10000 OR coalesce(is_high_risk_country, FALSE)) AS is_flagged,
       CASE WHEN run_at >= TIMESTAMP '2024-02-15 07:00:00' THEN channel END AS channel
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY run_at DESC) AS rk FROM heads)
WHERE rk = 1
