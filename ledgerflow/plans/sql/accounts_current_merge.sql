WITH initial AS (
  SELECT account_id, customer_name, country, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC NULLS LAST,
                                 customer_name DESC NULLS LAST, country DESC NULLS LAST) AS rn
    FROM account_master) WHERE rn = 1
), latest AS (
  SELECT account_id, customer_name, country, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY change_seq DESC) AS rn
    FROM (SELECT DISTINCT * FROM account_changes WHERE action = 'INSERT')) WHERE rn = 1
)
SELECT * FROM latest
UNION ALL
SELECT * FROM initial WHERE account_id NOT IN (SELECT account_id FROM latest)
