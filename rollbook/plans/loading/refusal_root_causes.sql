WITH RECURSIVE cells AS ({{checked_cells}}),
links AS (
    SELECT table_name, row_id, second_id, parent, try_cast(cell AS BIGINT) AS parent_id, is_orphan
    FROM cells WHERE parent IS NOT NULL
),
roots AS (
    SELECT table_name AS cause_table, row_id AS cause_id,
        CASE WHEN bool_or(is_missing) THEN 'MISSING_VALUE'
             WHEN bool_or(is_too_long) THEN 'TOO_LONG'
             ELSE 'BAD_' || upper(min(column_name)) END AS cause
    FROM cells WHERE is_missing OR is_too_long OR fails_check
    GROUP BY table_name, row_id
    UNION ALL
    SELECT parent, parent_id, 'ABSENT' FROM links WHERE is_orphan
),
descendants AS (
    SELECT cause_table, cause_id, cause, table_name, row_id, second_id
    FROM roots JOIN links ON parent = cause_table AND parent_id = cause_id
    UNION
    SELECT cause_table, cause_id, cause, child.table_name, child.row_id, child.second_id
    FROM descendants d JOIN links child ON parent = d.table_name AND parent_id = d.row_id
)
SELECT cause_table, cause_id, cause, table_name, count(DISTINCT (row_id, second_id)) AS rows_refused
FROM descendants
GROUP BY ALL
