SELECT base_currency, rate_date, quote_currency, count(*) AS candidates, count(DISTINCT rate) AS distinct_rates,
       min(rate) AS min_rate, max(rate) AS max_rate
FROM fx_candidates GROUP BY ALL HAVING count(DISTINCT rate) >= 2
