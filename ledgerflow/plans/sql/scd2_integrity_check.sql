SELECT DISTINCT account_id, problem FROM (
  SELECT account_id, 'multiple_open' AS problem FROM snapshot WHERE valid_to IS NULL
  GROUP BY account_id HAVING count(*) > 1
  UNION ALL
  SELECT a.account_id, 'overlap' FROM snapshot a JOIN snapshot b
    ON a.account_id = b.account_id AND a.valid_from < b.valid_from
   AND (a.valid_to IS NULL OR a.valid_to > b.valid_from) AND (b.valid_to IS NULL OR b.valid_to > b.valid_from)
  UNION ALL
  SELECT account_id, 'empty_interval' FROM snapshot WHERE valid_to <= valid_from)
