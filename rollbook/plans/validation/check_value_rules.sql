SELECT DISTINCT if(column_name = 'day_of_week', 'weekday', column_name) AS rule, row_id, second_id,
    cell AS bad_value
FROM ({{checked_cells}}) WHERE fails_check
