SELECT course_id, course_name, semester_name, first_name || ' ' || last_name AS instructor_name
FROM course
JOIN semester USING (semester_id)
JOIN (SELECT DISTINCT * FROM instructor) USING (instructor_id)
