SELECT transaction_id, account_id, customer_name, amount, currency, country, merchant, is_high_risk_country,
       event_timestamp, _loaded_at, (amount > 10000 OR coalesce(is_high_risk_country, FALSE)) AS is_flagged
FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY _loaded_at DESC) AS rk FROM (
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY transaction_id, _loaded_at ORDER BY
          enqueued_at DESC NULLS LAST, sequence_number DESC NULLS LAST, partition_id DESC NULLS LAST,
          account_id DESC NULLS LAST, customer_name DESC NULLS LAST, amount DESC NULLS LAST,
          currency DESC NULLS LAST, country DESC NULLS LAST, merchant DESC NULLS LAST,
          is_high_risk_country DESC NULLS LAST, event_timestamp DESC NULLS LAST) AS rn
      FROM bronze_transactions WHERE transaction_id IS NOT NULL)
    WHERE rn = 1 AND amount > 0))
WHERE rk = 1
