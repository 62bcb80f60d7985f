SELECT person_type AS table_name, person_id AS row_id, 'full_name' AS column_name,
    full_name AS stored_value
FROM ({{load_people}}) WHERE status = 'LOADED'
UNION ALL
SELECT 'course', course_id, 'course_level', course_level
FROM ({{load_courses}}) WHERE status = 'LOADED'
