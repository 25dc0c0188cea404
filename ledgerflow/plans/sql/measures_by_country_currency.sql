SELECT country, currency, count(*) AS total_transactions, sum(amount) AS total_volume,
       count(*) FILTER (WHERE is_flagged) AS flagged_transactions,
       coalesce(count(*) FILTER (WHERE is_flagged) / nullif(count(*), 0), 0)::DOUBLE AS flagged_rate
FROM silver GROUP BY ALL
