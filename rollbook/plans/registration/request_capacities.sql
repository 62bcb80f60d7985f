SELECT DISTINCT request_id, student_id, course_id, capacity,
    coalesce(n.enrolled_count, 0) AS enrolled_count, coalesce(n.waitlist_count, 0) AS waitlist_count
FROM registration_request
LEFT JOIN course USING (course_id)
LEFT JOIN ({{count_by_course}}) n USING (course_id)
