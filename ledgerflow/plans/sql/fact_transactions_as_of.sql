SELECT s.transaction_id, s.account_id, v.customer_name, v.country AS account_country, s.amount, s.currency,
       s.country, s.merchant, s.is_flagged, s.event_timestamp, v.valid_from AS account_version_valid_from
FROM silver s LEFT JOIN snapshot v
  ON v.account_id = s.account_id AND v.valid_from <= s.event_timestamp
 AND (v.valid_to IS NULL OR s.event_timestamp < v.valid_to)
