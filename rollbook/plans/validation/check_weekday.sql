SELECT * FROM ({{check_value_rules}}) WHERE rule = 'weekday'
