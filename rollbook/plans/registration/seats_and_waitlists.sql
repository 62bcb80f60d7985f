SELECT course_id, enrolled_count,
    (SELECT count(*) FROM waitlist w WHERE w.course_id = s.course_id) AS waitlist_count,
    remaining_seats, registration_status
FROM ({{course_registration_status}}) s
