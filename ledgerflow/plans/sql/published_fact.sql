WITH accepted AS (
  SELECT unnest(['GBP', 'USD', 'EUR', 'KES', 'NGN', 'ZAR']) AS code
), repaired AS (
  SELECT s.*, CASE WHEN account_id IN (SELECT account_id FROM snapshot) THEN account_id
                   ELSE upper(trim(account_id, E' \t\r\n')) END AS new_id,
         CASE WHEN currency IN (SELECT code FROM accepted) THEN currency ELSE upper(trim(currency, E' \t\r\n')) END AS new_currency
  FROM silver s
)
SELECT r.transaction_id, r.new_id AS account_id, v.customer_name, r.amount, r.new_currency AS currency, r.country, r.merchant,
       r.is_flagged, r.event_timestamp, v.valid_from AS account_version_valid_from,
       r.new_id <> r.account_id OR coalesce(r.new_currency <> r.currency, FALSE) AS repaired
FROM repaired r LEFT JOIN (SELECT * FROM snapshot WHERE valid_to IS NULL) v ON v.account_id = r.new_id
WHERE r.new_id IN (SELECT account_id FROM snapshot) AND (r.new_currency IS NULL OR r.new_currency IN (SELECT code FROM accepted))
