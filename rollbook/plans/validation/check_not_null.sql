SELECT DISTINCT table_name, row_id, second_id, column_name FROM ({{checked_cells}}) WHERE is_missing
