SELECT CAST(row_number() OVER (ORDER BY flagged_transactions DESC, account_id) AS INTEGER) AS rank,
       account_id, flagged_transactions, total_transactions
FROM (SELECT account_id, count(*) FILTER (WHERE is_flagged) AS flagged_transactions,
             count(*) AS total_transactions
      FROM silver WHERE account_id IS NOT NULL GROUP BY account_id)
WHERE flagged_transactions > 0
ORDER BY flagged_transactions DESC, account_id LIMIT 20
