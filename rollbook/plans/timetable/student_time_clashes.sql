WITH attended AS (
    FROM ({{valid_meetings}})
    JOIN (SELECT DISTINCT student_id, course_id FROM enrollment) USING (course_id)
)
SELECT student_id, a.course_id AS course_id_a, b.course_id AS course_id_b, semester_id,
    sum(least(a.end_time, b.end_time) - greatest(a.start_time, b.start_time))::BIGINT
        AS overlap_seconds
FROM attended a JOIN attended b USING (student_id, semester_id, day_of_week)
WHERE a.course_id < b.course_id AND a.start_time < b.end_time AND b.start_time < a.end_time
GROUP BY ALL
