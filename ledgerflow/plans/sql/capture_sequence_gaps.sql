SELECT partition_id, sequence_number + 1 AS gap_start, nxt - 1 AS gap_end, nxt - sequence_number - 1 AS missing_count
FROM (SELECT partition_id, sequence_number,
             lead(sequence_number) OVER (PARTITION BY partition_id ORDER BY sequence_number) AS nxt
      FROM (SELECT DISTINCT partition_id, sequence_number FROM raw_transactions))
WHERE nxt > sequence_number + 1
