WITH before AS (
  SELECT account_id, customer_name, country, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC NULLS LAST,
                                 customer_name DESC NULLS LAST, country DESC NULLS LAST) AS rn
    FROM account_master) WHERE rn = 1
), ch AS (SELECT DISTINCT * FROM account_changes),
last_change AS (
  SELECT account_id, change_seq, bool_or(action = 'INSERT') AS has_insert,
         max(customer_name) FILTER (WHERE action = 'INSERT') AS customer_name,
         max(country) FILTER (WHERE action = 'INSERT') AS country,
         max(updated_at) FILTER (WHERE action = 'INSERT') AS updated_at
  FROM ch WHERE (account_id, change_seq) IN (SELECT account_id, max(change_seq) FROM ch GROUP BY account_id)
  GROUP BY account_id, change_seq
), after AS (
  SELECT account_id, customer_name, country, updated_at FROM last_change WHERE has_insert
  UNION ALL
  SELECT * FROM before WHERE account_id NOT IN (SELECT account_id FROM last_change)
)
SELECT a.account_id, a.customer_name, a.country, a.updated_at, 'INSERT' AS action, FALSE AS is_update
FROM after a WHERE a.account_id NOT IN (SELECT account_id FROM before)
UNION ALL
SELECT b.account_id, b.customer_name, b.country, b.updated_at, 'DELETE', FALSE
FROM before b WHERE b.account_id NOT IN (SELECT account_id FROM after)
UNION ALL
SELECT b.account_id, b.customer_name, b.country, b.updated_at, 'DELETE', TRUE
FROM before b JOIN after a USING (account_id)
WHERE b.customer_name IS DISTINCT FROM a.customer_name OR b.country IS DISTINCT FROM a.country
   OR b.updated_at IS DISTINCT FROM a.updated_at
UNION ALL
SELECT a.account_id, a.customer_name, a.country, a.updated_at, 'INSERT', TRUE
FROM before b JOIN after a USING (account_id)
WHERE b.customer_name IS DISTINCT FROM a.customer_name OR b.country IS DISTINCT FROM a.country
   OR b.updated_at IS DISTINCT FROM a.updated_at
