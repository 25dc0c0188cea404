WITH f AS (
  SELECT _loaded_at, j,
         json_type(j, '$.transaction_id') AS t_id, json_type(j, '$.account_id') AS t_acc,
         json_type(j, '$.customer_name') AS t_name, json_type(j, '$.amount') AS t_amt,
         json_type(j, '$.currency') AS t_cur, json_type(j, '$.country') AS t_ctry,
         json_type(j, '$.merchant') AS t_mer, json_type(j, '$.is_high_risk_country') AS t_risk,
         json_type(j, '$.event_timestamp') AS t_ts
  FROM typed
), reasons AS (
  SELECT _loaded_at, 'unparseable_body' AS reason FROM f WHERE j IS NULL
  UNION ALL SELECT _loaded_at, 'bad_transaction_id' FROM f WHERE t_id NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT _loaded_at, 'bad_account_id' FROM f WHERE t_acc NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT _loaded_at, 'bad_customer_name' FROM f WHERE t_name NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT _loaded_at, 'bad_currency' FROM f WHERE t_cur NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT _loaded_at, 'bad_country' FROM f WHERE t_ctry NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT _loaded_at, 'bad_merchant' FROM f WHERE t_mer NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT _loaded_at, 'bad_amount' FROM f
    WHERE t_amt <> 'NULL' AND NOT (t_amt IN ('DOUBLE', 'BIGINT', 'UBIGINT')
          OR (t_amt = 'VARCHAR' AND regexp_full_match(j->>'$.amount', '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')))
  UNION ALL SELECT _loaded_at, 'bad_is_high_risk_country' FROM f
    WHERE t_risk <> 'NULL' AND NOT (t_risk IN ('BOOLEAN', 'VARCHAR') AND j->>'$.is_high_risk_country' IN ('true', 'false'))
  UNION ALL SELECT _loaded_at, 'bad_event_timestamp' FROM f
    WHERE t_ts <> 'NULL' AND (t_ts <> 'VARCHAR' OR TRY_CAST(regexp_replace(trim(j->>'$.event_timestamp'),
                                                             '(Z|[+-]00:?00)$', '') AS TIMESTAMP) IS NULL)
)
SELECT reason, count(*) AS rows, min(_loaded_at) AS first_loaded_at FROM reasons GROUP BY reason
