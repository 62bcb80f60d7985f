SELECT (SELECT coalesce(max(e.enrollment_id), 0) FROM enrollment e)
        + row_number() OVER (ORDER BY turn) AS enrollment_id,
    request_id, student_id, course_id, NULL::BIGINT AS grade_id,
    requested_at::DATE AS enrollment_date
FROM ({{decided_as_made}}) WHERE outcome = 'ENROLLED'
