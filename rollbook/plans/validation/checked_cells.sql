-- Every value with the rules that it breaks.
WITH cells AS ({{table_cells}}),
declared AS (
    SELECT *,
        CASE WHEN column_name IN ('department_name', 'major_name', 'course_name') THEN 100
             WHEN column_name = 'email' AND table_name = 'instructor' THEN 100
             WHEN column_name IN ('semester_name', 'first_name', 'last_name', 'email') THEN 50
             WHEN column_name = 'grade_letter' THEN 2
             WHEN column_name = 'day_of_week' THEN 10
             WHEN column_name = 'password_text' THEN 228 END AS max_length,
        if(column_name = 'password_text', strlen(cell), length(rtrim(cell, ' ')))::INTEGER
            AS actual_length,
        CASE WHEN column_name = 'prerequisite_course_id' THEN 'course'
             WHEN column_name IN (table_name || '_id', 'schedule_id') THEN NULL
             WHEN ends_with(column_name, '_id') THEN replace(column_name, '_id', '') END AS parent
    FROM cells
)
SELECT d.*,
    cell IS NULL AND NOT (table_name = 'enrollment' AND column_name = 'grade_id') AS is_missing,
    actual_length > max_length AS is_too_long,
    parent IS NOT NULL AND cell IS NOT NULL AND known_id IS NULL AS is_orphan,
    column_name IN ('start_time', 'end_time')
        AND NOT regexp_full_match(cell, '(\d|[01]\d|2[0-3])(:[0-5]\d){1,2}') AS is_bad_time,
    CASE column_name
        WHEN 'capacity' THEN cell IS NULL OR try_cast(cell AS INTEGER) NOT BETWEEN 5 AND 100
        WHEN 'grade_point'
            THEN cell IS NULL OR round(try_cast(cell AS DECIMAL(9, 3)), 2) NOT BETWEEN 0 AND 4
        WHEN 'day_of_week'
            THEN lower(rtrim(cell, ' ')) NOT IN ({{weekday_names}})
    END AS fails_check
FROM declared d
LEFT JOIN (SELECT DISTINCT table_name AS known_in, row_id::VARCHAR AS known_id FROM cells)
    ON known_in = parent AND known_id = cell
