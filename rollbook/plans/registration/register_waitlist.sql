SELECT (SELECT coalesce(max(w.waitlist_id), 0) FROM waitlist w)
        + row_number() OVER (ORDER BY turn) AS waitlist_id,
    request_id, student_id, course_id, requested_at::DATE AS request_date, priority
FROM ({{decided_as_made}}) WHERE outcome = 'WAITLISTED'
