SELECT country, rank, merchant, total_volume, transactions FROM (
  SELECT country, merchant, total_volume, transactions,
         CAST(row_number() OVER (PARTITION BY country ORDER BY total_volume DESC, merchant) AS INTEGER) AS rank
  FROM (SELECT country, merchant, round(sum(amount), 2) AS total_volume, count(*) AS transactions
        FROM silver WHERE merchant IS NOT NULL GROUP BY ALL))
WHERE rank <= 10
