WITH c AS (SELECT DISTINCT * FROM account_changes),
per AS (
  SELECT account_id, change_seq, min(CAST(changed_at AS DATE)) AS change_date, bool_or(is_update) AS is_update,
         bool_or(action = 'INSERT') AS has_insert, bool_or(action = 'DELETE') AS has_delete,
         max(customer_name) FILTER (WHERE action = 'INSERT') AS new_name,
         max(country) FILTER (WHERE action = 'INSERT') AS new_country,
         max(customer_name) FILTER (WHERE action = 'DELETE') AS old_name,
         max(country) FILTER (WHERE action = 'DELETE') AS old_country
  FROM c GROUP BY account_id, change_seq
)
SELECT change_date,
       count(*) FILTER (WHERE has_insert AND NOT is_update) AS inserts,
       count(*) FILTER (WHERE is_update) AS updates,
       count(*) FILTER (WHERE has_delete AND NOT is_update) AS deletes,
       count(*) FILTER (WHERE is_update AND new_name IS NOT DISTINCT FROM old_name
                        AND new_country IS NOT DISTINCT FROM old_country) AS touch_only_updates
FROM per GROUP BY change_date
