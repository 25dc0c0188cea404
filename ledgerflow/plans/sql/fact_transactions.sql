SELECT s.transaction_id, s.account_id, v.customer_name, s.amount, s.currency, s.country, s.merchant, s.is_flagged,
       s.event_timestamp, v.valid_from AS account_version_valid_from
FROM silver s LEFT JOIN (SELECT * FROM snapshot WHERE valid_to IS NULL) v ON v.account_id = s.account_id
