SELECT table_name, row_id AS key_id, second_id, count(DISTINCT row_no) AS row_count
FROM ({{table_cells}})
GROUP BY ALL HAVING row_count > 1
