SELECT s.transaction_id, s.amount AS kept_amount, s._loaded_at AS kept_loaded_at,
       b.amount AS latest_amount, b._loaded_at AS latest_loaded_at
FROM silver s JOIN (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY
      _loaded_at DESC NULLS LAST, enqueued_at DESC NULLS LAST, sequence_number DESC NULLS LAST,
      partition_id DESC NULLS LAST, account_id DESC NULLS LAST, customer_name DESC NULLS LAST,
      amount DESC NULLS LAST) AS rn
  FROM bronze_transactions) b USING (transaction_id)
WHERE rn = 1 AND (b.amount <= 0 OR b.amount IS NULL)
