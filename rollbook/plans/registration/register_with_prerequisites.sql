WITH queue AS (
    SELECT *, row_number() OVER (ORDER BY requested_at, request_id) AS turn,
        request_id IN (
            SELECT request_id
            FROM registration_request r
            JOIN course_prerequisite p
                ON p.course_id = r.course_id AND prerequisite_course_id <> p.course_id
            ANTI JOIN enrollment e
                ON e.student_id = r.student_id AND e.course_id = prerequisite_course_id
        ) AS is_unprepared
    FROM (SELECT DISTINCT * FROM registration_request)
)
SELECT request_id, student_id, course_id, outcome FROM ({{decided_in_turn}})
