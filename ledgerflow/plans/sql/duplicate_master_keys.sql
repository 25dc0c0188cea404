SELECT account_id, count(*) AS row_count,
       count(DISTINCT (customer_name, country, updated_at)) AS distinct_versions
FROM account_master GROUP BY account_id HAVING count(*) > 1
