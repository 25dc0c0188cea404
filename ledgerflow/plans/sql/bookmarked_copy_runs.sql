WITH bookmark AS (
  SELECT source_name, try_cast(regexp_replace(last_loaded_value, 'Z$', '+00:00') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS mark
  FROM load_bookmarks),
copied AS (
  SELECT f.source_name, f.size_bytes, f.modified_at, m.mark,
         greatest(time_bucket(INTERVAL 1 DAY, f.modified_at - INTERVAL 6 HOUR - INTERVAL 1 MICROSECOND) + INTERVAL 30 HOUR,
                  TIMESTAMP '2024-01-02 06:00:00') AS run_at
  FROM landing_files f JOIN bookmark m USING (source_name) WHERE f.modified_at > m.mark),
by_run AS (
  SELECT run_at, source_name, count(*) AS copied_files, sum(size_bytes)::BIGINT AS copied_bytes, max(modified_at) AS bookmark_after,
         any_value(mark) AS mark
  FROM copied GROUP BY ALL)
SELECT run_at, source_name, copied_files, copied_bytes,
       coalesce(lag(bookmark_after) OVER (PARTITION BY source_name ORDER BY run_at), mark) AS bookmark_before, bookmark_after
FROM by_run
