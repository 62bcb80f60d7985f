SELECT waitlist_id, course_id, student_id,
    row_number() OVER (
        PARTITION BY course_id ORDER BY priority NULLS LAST, request_date NULLS LAST, waitlist_id
    ) AS queue_position,
    count(*) OVER (PARTITION BY course_id) AS queue_length,
    coalesce(priority = queue_position, false) AS priority_ok,
    queue_position > 15 AS over_limit,
    EXISTS (FROM enrollment e WHERE e.student_id = w.student_id AND e.course_id = w.course_id)
        AS already_enrolled
FROM waitlist w WHERE course_id IS NOT NULL
