SELECT account_id, customer_name, country, valid_from, valid_to FROM snapshot WHERE account_id = 'ACC00000007'
