WITH bodies AS (
  SELECT _loaded_at, j, json_keys(j) AS keys FROM typed WHERE j IS NOT NULL
), declared AS (
  SELECT unnest(['transaction_id', 'account_id', 'customer_name', 'amount', 'currency', 'country', 'merchant',
                 'is_high_risk_country', 'event_timestamp']) AS field
), found AS (
  SELECT _loaded_at, field, CASE json_type(j, '$."' || field || '"') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
         WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type
  FROM (SELECT _loaded_at, j, unnest(keys) AS field FROM bodies)
  UNION ALL
  SELECT _loaded_at, field, 'missing' FROM bodies, declared WHERE NOT list_contains(keys, field)
)
SELECT field, json_type, count(*) AS body_count, min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at,
       field IN (SELECT field FROM declared) AND json_type IN ('null', CASE field WHEN 'amount' THEN 'number'
         WHEN 'is_high_risk_country' THEN 'boolean' ELSE 'string' END) AS expected
FROM found GROUP BY ALL
