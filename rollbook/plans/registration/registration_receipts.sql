SELECT first(d.request_id ORDER BY requested_at, d.request_id) AS request_id, student_id, course_id,
    first(d.message ORDER BY requested_at, d.request_id) AS message,
    last(d.message ORDER BY requested_at, d.request_id) AS last_message,
    count(*) AS requests
FROM ({{register_batch}}) d
WHERE student_id IN (SELECT student_id FROM student)
GROUP BY student_id, course_id
