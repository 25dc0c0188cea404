SELECT currency, count(*) AS n_records FROM silver
WHERE currency IS NOT NULL AND currency NOT IN ('GBP', 'USD', 'EUR', 'KES', 'NGN', 'ZAR')
GROUP BY currency
