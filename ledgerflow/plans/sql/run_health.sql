WITH p AS (
  SELECT DISTINCT payload FROM run_payloads
), n AS (
  SELECT CASE WHEN json_type(j, '$.source') IS NOT NULL THEN j->>'$.source' ELSE 'dbt Cloud' END AS source,
         CASE WHEN json_type(j, '$.source') IS NOT NULL THEN j->>'$.pipeline_name' ELSE j->>'$.data.jobName' END
           AS pipeline_name,
         CASE lower(trim(CASE WHEN json_type(j, '$.source') IS NOT NULL THEN j->>'$.status'
                              ELSE j->>'$.data.runStatus' END))
              WHEN 'succeeded' THEN 'succeeded' WHEN 'success' THEN 'succeeded'
              WHEN 'failed' THEN 'failed' WHEN 'errored' THEN 'failed' WHEN 'cancelled' THEN 'cancelled'
              WHEN 'inprogress' THEN 'running' WHEN 'running' THEN 'running' END AS st,
         TRY_CAST(regexp_replace(trim(CASE WHEN json_type(j, '$.source') IS NOT NULL THEN j->>'$.run_time'
                                           ELSE j->>'$.data.runFinishedAt' END), '(Z|[+-]00:?00)$', '')
                  AS TIMESTAMP) AS run_ts
  FROM (SELECT payload::JSON AS j FROM p WHERE json_valid(payload) AND regexp_matches(payload, '^\s*\{'))
  WHERE json_type(j, '$.source') IS NOT NULL OR json_type(j, '$.data') IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pipeline_name ORDER BY run_ts DESC NULLS LAST,
           CASE st WHEN 'failed' THEN 4 WHEN 'cancelled' THEN 3 WHEN 'running' THEN 2 WHEN 'succeeded' THEN 1 END
             DESC NULLS LAST, st DESC NULLS LAST, source DESC NULLS LAST) AS rk
  FROM n
)
SELECT pipeline_name, max(source) FILTER (WHERE rk = 1) AS source, count(*) AS runs,
       max(run_ts) AS last_run_time, max(st) FILTER (WHERE rk = 1) AS last_status,
       max(run_ts) FILTER (WHERE st = 'succeeded') AS last_success_time
FROM ranked GROUP BY pipeline_name
