WITH candidates AS (
    SELECT waitlist_id, student_id, course_id, queue_position, remaining_seats
    FROM ({{waitlist_queue}})
    JOIN ({{course_seats}}) USING (course_id)
    JOIN semester USING (semester_id)
    WHERE end_date > DATE '2026-06-26' AND NOT already_enrolled
        AND student_id IN (SELECT student_id FROM student)
    QUALIFY queue_position = min(queue_position) OVER (PARTITION BY course_id, student_id)
)
SELECT waitlist_id, student_id, course_id, DATE '2026-06-26' AS enrollment_date,
    (SELECT coalesce(max(e.enrollment_id), 0) FROM enrollment e)
        + row_number() OVER (ORDER BY course_id, queue_position) AS enrollment_id
FROM (
    FROM candidates
    QUALIFY row_number() OVER (PARTITION BY course_id ORDER BY queue_position) <= remaining_seats
)
