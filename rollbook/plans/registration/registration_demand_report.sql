SELECT course_id, count(request_id) AS requests,
    count(*) FILTER (outcome = 'ENROLLED') AS newly_enrolled,
    count(*) FILTER (outcome = 'WAITLISTED') AS newly_waitlisted,
    count(DISTINCT student_id) FILTER (outcome = 'REJECTED_FULL') AS turned_away,
    max(requested_at) FILTER (outcome = 'ENROLLED' AND past_last_seat = 0) AS filled_at
FROM course LEFT JOIN ({{decided_as_made}}) USING (course_id)
GROUP BY course_id
