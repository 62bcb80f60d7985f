SELECT table_name, column_name, try_cast(cell AS BIGINT) AS missing_id, count(*) AS row_count
FROM ({{checked_cells}}) WHERE is_orphan
GROUP BY ALL
