WITH written AS (
  SELECT run_at, transaction_id, amount > 10000 OR coalesce(is_high_risk_country, FALSE) AS is_flagged,
         struct_pack(account_id, amount, currency, country, merchant, event_timestamp) AS filed
  FROM heads
), compared AS (
  SELECT *, coalesce(lag(is_flagged) OVER w, FALSE) AS was_flagged, lag(filed) OVER w AS before
  FROM written WINDOW w AS (PARTITION BY transaction_id ORDER BY run_at)
)
SELECT run_at, transaction_id,
       CASE WHEN NOT was_flagged THEN 'new' WHEN is_flagged THEN 'amended' ELSE 'withdrawn' END AS action,
       filed.account_id, filed.amount, filed.currency, filed.country, filed.merchant, filed.event_timestamp
FROM compared WHERE is_flagged <> was_flagged OR (is_flagged AND filed IS DISTINCT FROM before)
