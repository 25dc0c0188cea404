-- Shared CTEs for DuckDB: raw capture records typed into bronze, then silver as
-- the daily 07:00 UTC incremental build leaves it. Tables are views named after
-- the landed tables.
typed AS (
  SELECT r.*,
         CASE WHEN txt IS NOT NULL AND json_valid(txt) AND regexp_matches(txt, '^\s*\{')
              THEN txt::JSON END AS j
  FROM (SELECT *, TRY(decode(body)) AS txt FROM raw_transactions) r
),
bronze_transactions AS (
  SELECT sequence_number, partition_id,
         try_strptime(enqueued_time_utc, '%m/%d/%Y %I:%M:%S %p') AS enqueued_at,
         CASE WHEN json_type(j, '$.transaction_id') = 'VARCHAR' THEN j->>'$.transaction_id' END AS transaction_id,
         CASE WHEN json_type(j, '$.account_id') = 'VARCHAR' THEN j->>'$.account_id' END AS account_id,
         CASE WHEN json_type(j, '$.customer_name') = 'VARCHAR' THEN j->>'$.customer_name' END AS customer_name,
         CASE WHEN json_type(j, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.amount' AS DOUBLE)
              WHEN json_type(j, '$.amount') = 'VARCHAR'
                   AND regexp_full_match(j->>'$.amount', '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
              THEN TRY_CAST(j->>'$.amount' AS DOUBLE) END AS amount,
         CASE WHEN json_type(j, '$.currency') = 'VARCHAR' THEN j->>'$.currency' END AS currency,
         CASE WHEN json_type(j, '$.country') = 'VARCHAR' THEN j->>'$.country' END AS country,
         CASE WHEN json_type(j, '$.merchant') = 'VARCHAR' THEN j->>'$.merchant' END AS merchant,
         CASE WHEN json_type(j, '$.is_high_risk_country') IN ('BOOLEAN', 'VARCHAR')
              THEN CASE j->>'$.is_high_risk_country' WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END
         END AS is_high_risk_country,
         CASE WHEN json_type(j, '$.event_timestamp') = 'VARCHAR'
              THEN TRY_CAST(regexp_replace(trim(j->>'$.event_timestamp'), '(Z|[+-]00:?00)$', '') AS TIMESTAMP)
         END AS event_timestamp,
         _loaded_at,
         CASE WHEN json_type(j, '$.channel') = 'VARCHAR' THEN j->>'$.channel' END AS channel
  FROM typed WHERE j IS NOT NULL
),
runs AS (
  SELECT b.*,
         greatest(CASE WHEN date_trunc('day', _loaded_at - INTERVAL 7 HOUR) + INTERVAL 7 HOUR < _loaded_at
                       THEN date_trunc('day', _loaded_at - INTERVAL 7 HOUR) + INTERVAL 31 HOUR
                       ELSE date_trunc('day', _loaded_at - INTERVAL 7 HOUR) + INTERVAL 7 HOUR END,
                  TIMESTAMP '2024-01-01 07:00:00') AS run_at
  FROM bronze_transactions b WHERE transaction_id IS NOT NULL
),
heads AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id, run_at ORDER BY
        _loaded_at DESC NULLS LAST, enqueued_at DESC NULLS LAST, sequence_number DESC NULLS LAST,
        partition_id DESC NULLS LAST, account_id DESC NULLS LAST, customer_name DESC NULLS LAST,
        amount DESC NULLS LAST, currency DESC NULLS LAST, country DESC NULLS LAST,
        merchant DESC NULLS LAST, is_high_risk_country DESC NULLS LAST,
        event_timestamp DESC NULLS LAST) AS rn
    FROM runs) WHERE rn = 1 AND amount > 0
),
silver AS (
  SELECT transaction_id, account_id, customer_name, amount, currency, country, merchant,
         is_high_risk_country, event_timestamp, _loaded_at,
         (amount > 10000 OR coalesce(is_high_risk_country, FALSE)) AS is_flagged
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY run_at DESC) AS rk FROM heads)
  WHERE rk = 1
)
