SELECT * FROM ({{list_entries}})
SEMI JOIN (
    SELECT student_id, course_id FROM enrollment
    WHERE student_id IS NOT NULL AND course_id IS NOT NULL
    GROUP BY student_id, course_id ORDER BY count(*) DESC, student_id, course_id LIMIT 1
) USING (student_id, course_id)
