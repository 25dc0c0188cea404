WITH p AS (
  SELECT payload_id, payload::JSON AS j FROM run_payloads
  WHERE json_valid(payload) AND regexp_matches(payload, '^\s*\{')
), n AS (
  SELECT payload_id,
         CASE WHEN json_type(j, '$.source') IS NOT NULL THEN j->>'$.source' ELSE 'dbt Cloud' END AS source,
         CASE WHEN json_type(j, '$.source') IS NOT NULL THEN j->>'$.pipeline_name' ELSE j->>'$.data.jobName' END
           AS pipeline_name,
         CASE WHEN json_type(j, '$.source') IS NOT NULL THEN j->>'$.status' ELSE j->>'$.data.runStatus' END AS status,
         CASE WHEN json_type(j, '$.source') IS NOT NULL THEN j->>'$.error_message'
              ELSE j->>'$.data.runStatusMessage' END AS error_message,
         CASE WHEN json_type(j, '$.source') IS NOT NULL THEN j->>'$.run_time' ELSE j->>'$.data.runFinishedAt' END
           AS run_time
  FROM p WHERE json_type(j, '$.source') IS NOT NULL OR json_type(j, '$.data') IS NOT NULL
)
SELECT payload_id, coalesce(source, '') AS source, coalesce(pipeline_name, '') AS pipeline_name,
       coalesce(status, '') AS status, coalesce(error_message, '') AS error_message,
       coalesce(run_time, '') AS run_time,
       'Pipeline failure' || chr(10) || 'Source: ' || coalesce(source, '') || chr(10) || 'Pipeline: '
         || coalesce(pipeline_name, '') || chr(10) || 'Error: ' || coalesce(error_message, '') || chr(10)
         || 'Time: ' || coalesce(run_time, '') AS message
FROM n WHERE lower(trim(status)) IN ('failed', 'errored')
