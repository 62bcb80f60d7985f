WITH cells AS ({{checked_cells}}),
links AS (
    SELECT table_name, row_id, second_id, parent, try_cast(cell AS BIGINT) AS parent_id
    FROM cells WHERE parent IS NOT NULL
),
refused AS (
    WITH RECURSIVE passed_down AS (
        SELECT table_name, row_id, second_id FROM cells
        WHERE is_missing OR is_too_long OR is_orphan OR is_bad_time OR fails_check
        UNION
        SELECT child.table_name, child.row_id, child.second_id
        FROM passed_down p JOIN links child ON parent = p.table_name AND parent_id = p.row_id
    )
    SELECT table_name, count(*) AS n FROM (SELECT DISTINCT * FROM passed_down) GROUP BY ALL
),
sizes AS (
    SELECT table_name, count(DISTINCT row_no) AS n_read,
        count(DISTINCT (row_id, second_id)) AS n_keys
    FROM cells GROUP BY ALL
)
SELECT table_name, coalesce(n_read, 0) AS rows_read, coalesce(n_read - n_keys, 0) AS copies_dropped,
    coalesce(n, 0) AS rows_refused, coalesce(n_keys, 0) - rows_refused AS rows_stored
FROM (
    SELECT unnest(['department', 'major', 'semester', 'grade', 'student', 'instructor', 'course',
        'course_schedule', 'course_prerequisite', 'enrollment', 'waitlist']) AS table_name
)
LEFT JOIN sizes USING (table_name) LEFT JOIN refused USING (table_name)
