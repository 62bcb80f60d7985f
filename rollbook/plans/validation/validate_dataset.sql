WITH checked_rows AS (
    SELECT table_name,
        bool_or(is_missing) AS not_null,
        count(*) OVER (PARTITION BY table_name, row_id, second_id) > 1 AS primary_key,
        bool_or(is_orphan) AS foreign_key,
        bool_or(is_too_long) AS "length",
        bool_or(is_bad_time) AS "type",
        bool_or(fails_check) AS "check"
    FROM ({{checked_cells}})
    GROUP BY table_name, row_no, row_id, second_id
),
table_names AS (
    SELECT unnest(['department', 'major', 'semester', 'grade', 'student', 'instructor', 'course',
        'course_schedule', 'course_prerequisite', 'enrollment', 'waitlist']) AS table_name
)
SELECT table_name, rule, count(present) AS rows_checked, count(*) FILTER (broken) AS violations
FROM (FROM table_names LEFT JOIN (SELECT *, true AS present FROM checked_rows) USING (table_name))
UNPIVOT INCLUDE NULLS (
    broken FOR rule IN (not_null, primary_key, foreign_key, "length", "type", "check")
)
GROUP BY ALL
