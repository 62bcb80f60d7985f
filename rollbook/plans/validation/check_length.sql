SELECT DISTINCT table_name, row_id, second_id, column_name, actual_length, max_length
FROM ({{checked_cells}}) WHERE is_too_long
