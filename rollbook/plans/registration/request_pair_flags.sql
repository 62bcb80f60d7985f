SELECT DISTINCT request_id, student_id, course_id,
    EXISTS (FROM enrollment e WHERE e.student_id = r.student_id AND e.course_id = r.course_id)
        AS is_enrolled,
    EXISTS (FROM waitlist w WHERE w.student_id = r.student_id AND w.course_id = r.course_id)
        AS is_waitlisted
FROM registration_request r
