-- Shared CTEs for DuckDB: the account replica state at each daily 07:00 UTC
-- snapshot run (2024-01-01 to 2024-04-01) and the Type 2 history it produces.
acc_initial AS (
  SELECT account_id, customer_name, country FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC NULLS LAST,
                                 customer_name DESC NULLS LAST, country DESC NULLS LAST) AS rn
    FROM account_master) WHERE rn = 1
),
acc_events AS (
  SELECT account_id, TIMESTAMP '2024-01-01 07:00:00' AS run_at, 0 AS prio, NULL::BIGINT AS change_seq,
         customer_name, country FROM acc_initial
  UNION ALL
  SELECT account_id,
         greatest(CASE WHEN date_trunc('day', changed_at - INTERVAL 7 HOUR) + INTERVAL 7 HOUR < changed_at
                       THEN date_trunc('day', changed_at - INTERVAL 7 HOUR) + INTERVAL 31 HOUR
                       ELSE date_trunc('day', changed_at - INTERVAL 7 HOUR) + INTERVAL 7 HOUR END,
                  TIMESTAMP '2024-01-01 07:00:00'),
         1, change_seq, customer_name, country
  FROM (SELECT DISTINCT * FROM account_changes)
  WHERE action = 'INSERT' AND changed_at <= TIMESTAMP '2024-04-01 07:00:00'
),
acc_per_run AS (
  SELECT account_id, run_at,
         max(struct_pack(prio := prio, seq := change_seq, customer_name := customer_name, country := country)) AS s
  FROM acc_events GROUP BY account_id, run_at
),
acc_states AS (
  SELECT account_id, run_at,
         max(s) OVER (PARTITION BY account_id ORDER BY run_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st
  FROM acc_per_run
),
acc_runs AS (
  SELECT account_id, run_at, st,
         lag(st) OVER (PARTITION BY account_id ORDER BY run_at) AS prev
  FROM acc_states
),
snapshot AS (
  SELECT account_id, st.customer_name AS customer_name, st.country AS country, run_at AS valid_from,
         lead(run_at) OVER (PARTITION BY account_id ORDER BY run_at) AS valid_to
  FROM acc_runs
  WHERE prev IS NULL OR prev.customer_name IS DISTINCT FROM st.customer_name
        OR prev.country IS DISTINCT FROM st.country
)
