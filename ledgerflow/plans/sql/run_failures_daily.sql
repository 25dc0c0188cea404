WITH p AS (
  SELECT DISTINCT payload FROM run_payloads
), n AS (
  SELECT CASE WHEN json_type(j, '$.source') IS NOT NULL THEN j->>'$.pipeline_name' ELSE j->>'$.data.jobName' END
           AS pipeline_name,
         lower(trim(CASE WHEN json_type(j, '$.source') IS NOT NULL THEN j->>'$.status'
                         ELSE j->>'$.data.runStatus' END)) AS st,
         CASE WHEN json_type(j, '$.source') IS NOT NULL THEN j->>'$.run_time' ELSE j->>'$.data.runFinishedAt' END
           AS run_time
  FROM (SELECT payload::JSON AS j FROM p WHERE json_valid(payload) AND regexp_matches(payload, '^\s*\{'))
  WHERE json_type(j, '$.source') IS NOT NULL OR json_type(j, '$.data') IS NOT NULL
)
SELECT pipeline_name, CAST(TRY_CAST(regexp_replace(trim(run_time), '(Z|[+-]00:?00)$', '') AS TIMESTAMP) AS DATE)
         AS run_date,
       count(*) AS runs, count(*) FILTER (WHERE st IN ('failed', 'errored')) AS failures,
       count(*) FILTER (WHERE st = 'cancelled') AS cancelled,
       (count(*) FILTER (WHERE st IN ('failed', 'errored')) / count(*))::DOUBLE AS failure_rate
FROM n GROUP BY ALL
