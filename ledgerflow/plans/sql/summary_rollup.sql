SELECT CASE grouping(month, country, currency) WHEN 0 THEN 'month_country_currency'
            WHEN 1 THEN 'month_country' WHEN 3 THEN 'month' ELSE 'total' END AS level,
       month, country, currency, sum(transaction_count) AS transaction_count,
       sum(total_amount) AS total_amount, sum(flagged_count) AS flagged_count
FROM (SELECT CAST(date_trunc('month', event_timestamp) AS DATE) AS month, country, currency,
             count(*) AS transaction_count, sum(amount) AS total_amount,
             count(*) FILTER (WHERE is_flagged) AS flagged_count
      FROM silver GROUP BY ALL)
GROUP BY GROUPING SETS ((month, country, currency), (month, country), (month), ())
