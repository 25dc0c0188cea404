SELECT country, count(*) FILTER (WHERE is_flagged) AS flagged_transactions, count(*) AS total_transactions
FROM silver GROUP BY country
