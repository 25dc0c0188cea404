WITH records AS (
  SELECT r.*, count(*) AS copies FROM raw_transactions r GROUP BY ALL
), keyed AS (
  SELECT row_number() OVER () AS rid, * FROM records
), parsed AS (
  SELECT k.*, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND regexp_matches(txt, '^\s*\{') THEN txt::JSON END AS j
  FROM (SELECT *, TRY(decode(body)) AS txt FROM keyed) k
), copies_of AS (
  SELECT rid, partition_id, sequence_number, _loaded_at, copies, j IS NOT NULL AS ok,
         CASE WHEN json_type(j, '$.transaction_id') = 'VARCHAR' THEN j->>'$.transaction_id' END AS transaction_id,
         coalesce(CASE WHEN json_type(j, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT') OR json_type(j, '$.amount') = 'VARCHAR'
              AND regexp_full_match(j->>'$.amount', '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
              THEN TRY_CAST(j->>'$.amount' AS DOUBLE) END, 0) AS amount,
         row_number() OVER (ORDER BY _loaded_at, try_strptime(enqueued_time_utc, '%m/%d/%Y %I:%M:%S %p') NULLS FIRST,
                            sequence_number, partition_id, rid) AS place,
         CAST(CAST(_loaded_at - INTERVAL 7 HOUR - INTERVAL 1 MICROSECOND AS DATE) AS TIMESTAMP) + INTERVAL 31 HOUR AS run_at
  FROM parsed
), takeable AS (
  SELECT * FROM copies_of WHERE transaction_id IS NOT NULL
), head AS (
  SELECT transaction_id, run_at, max(place) AS place FROM takeable GROUP BY ALL
), stored AS (
  SELECT t.* FROM head JOIN takeable t USING (transaction_id, run_at, place) WHERE t.amount > 0
), readings AS (
  SELECT t.rid, coalesce(min(s.run_at), (SELECT max(run_at) FROM takeable)) AS last_read
  FROM takeable t LEFT JOIN (SELECT run_at, max(_loaded_at) AS mark FROM stored GROUP BY ALL) s ON s.mark >= t._loaded_at
  GROUP BY t.rid
), picks AS (
  SELECT r.rid, max(o.place) AS place
  FROM readings r JOIN takeable t USING (rid) JOIN takeable o ON o.transaction_id = t.transaction_id AND o.run_at <= r.last_read
  GROUP BY r.rid
)
SELECT c.partition_id, c.sequence_number, c._loaded_at, c.transaction_id, c.copies,
       CASE WHEN NOT c.ok THEN 'quarantined' WHEN c.transaction_id IS NULL THEN 'no_id'
            WHEN s.rid IS NOT NULL AND s.run_at = max(s.run_at) OVER (PARTITION BY c.transaction_id) THEN 'current'
            WHEN s.rid IS NOT NULL THEN 'replaced'
            WHEN p.place = c.place THEN 'invalid' ELSE 'outranked' END AS fate
FROM copies_of c LEFT JOIN stored s USING (rid) LEFT JOIN picks p USING (rid)
