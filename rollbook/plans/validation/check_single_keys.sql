SELECT table_name, key_id, row_count FROM ({{check_primary_keys}}) WHERE second_id IS NULL
