WITH won AS MATERIALIZED ({{register_enrollments}}),
attended AS (
    FROM ({{valid_meetings}})
    JOIN (SELECT student_id, course_id FROM enrollment UNION SELECT student_id, course_id FROM won)
        USING (course_id)
)
SELECT request_id, student_id, a.course_id, b.course_id AS clashes_with,
    sum(least(a.end_time, b.end_time) - greatest(a.start_time, b.start_time))::BIGINT
        AS overlap_seconds
FROM (FROM attended JOIN won USING (student_id, course_id)) a
JOIN attended b USING (student_id, semester_id, day_of_week)
WHERE a.course_id <> b.course_id AND a.start_time < b.end_time AND b.start_time < a.end_time
GROUP BY ALL
