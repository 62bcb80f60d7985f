SELECT 'enrollment' AS list_name, enrollment_id AS row_id, student_id, course_id,
    enrollment_date AS entry_date
FROM enrollment
UNION ALL
SELECT 'waitlist', waitlist_id, student_id, course_id, request_date FROM waitlist
