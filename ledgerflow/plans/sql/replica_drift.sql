WITH initial AS (
  SELECT account_id, customer_name, country, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC NULLS LAST,
                                 customer_name DESC NULLS LAST, country DESC NULLS LAST) AS rn
    FROM account_master) WHERE rn = 1
), ch AS (SELECT DISTINCT * FROM account_changes),
latest AS (
  SELECT account_id, customer_name, country, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY change_seq DESC) AS rn
    FROM ch WHERE action = 'INSERT') WHERE rn = 1
), replica AS (
  SELECT * FROM latest UNION ALL SELECT * FROM initial WHERE account_id NOT IN (SELECT account_id FROM latest)
), last_change AS (
  SELECT account_id, bool_or(action = 'INSERT') AS has_insert,
         max(customer_name) FILTER (WHERE action = 'INSERT') AS customer_name,
         max(country) FILTER (WHERE action = 'INSERT') AS country,
         max(updated_at) FILTER (WHERE action = 'INSERT') AS updated_at
  FROM ch WHERE (account_id, change_seq) IN (SELECT account_id, max(change_seq) FROM ch GROUP BY account_id)
  GROUP BY account_id
), source AS (
  SELECT account_id, customer_name, country, updated_at FROM last_change WHERE has_insert
  UNION ALL SELECT * FROM initial WHERE account_id NOT IN (SELECT account_id FROM last_change)
)
SELECT coalesce(r.account_id, s.account_id) AS account_id,
       CASE WHEN s.account_id IS NULL THEN 'missing_in_source'
            WHEN r.account_id IS NULL THEN 'missing_in_replica'
            ELSE 'values_differ' END AS drift
FROM replica r FULL OUTER JOIN source s ON r.account_id = s.account_id
WHERE s.account_id IS NULL OR r.account_id IS NULL
   OR r.customer_name IS DISTINCT FROM s.customer_name OR r.country IS DISTINCT FROM s.country
   OR r.updated_at IS DISTINCT FROM s.updated_at
