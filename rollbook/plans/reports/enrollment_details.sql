SELECT enrollment_id, student_id, first_name || ' ' || last_name AS student_name, course_name,
    semester_name, instructor_name, enrollment_date, grade_letter
FROM ({{enrollment_grades}})
JOIN (SELECT DISTINCT * FROM student) USING (student_id)
JOIN ({{course_offerings}}) USING (course_id)
