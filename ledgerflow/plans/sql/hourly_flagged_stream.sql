SELECT date_trunc('hour', event_timestamp) AS hour_start, country, count(*) AS deliveries,
       count(*) FILTER (WHERE amount > 10000 OR is_high_risk_country) AS rule_hits
FROM bronze_transactions WHERE event_timestamp IS NOT NULL GROUP BY ALL
