SELECT * FROM ({{check_primary_keys}}) WHERE second_id IS NOT NULL
