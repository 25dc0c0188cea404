SELECT count(*) AS total_transactions, sum(amount) AS total_volume,
       coalesce(count(*) FILTER (WHERE is_flagged) / nullif(count(*), 0), 0)::DOUBLE AS flagged_rate
FROM silver
