SELECT 'student' AS person_type, student_id AS person_id,
    first_name || ' ' || last_name AS full_name
FROM student
UNION
SELECT 'instructor', instructor_id, first_name || ' ' || last_name FROM instructor
