SELECT list_name, row_id, course_id, student_id, first_name || ' ' || last_name AS student_name,
    entry_date
FROM ({{list_entries}}) LEFT JOIN (SELECT DISTINCT * FROM student) USING (student_id)
WHERE course_id = (
    SELECT course_id FROM enrollment WHERE course_id IS NOT NULL
    GROUP BY course_id ORDER BY count(*) DESC, course_id LIMIT 1
)
