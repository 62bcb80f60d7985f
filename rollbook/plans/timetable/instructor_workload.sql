SELECT instructor_id, semester_id, courses, credits, enrollment_rows, students,
    coalesce(seconds, 0)::BIGINT AS weekly_seconds
FROM (
    SELECT instructor_id, semester_id, count(*) AS courses,
        sum(if(c.credits > 0, c.credits, 0))::BIGINT AS credits
    FROM course c GROUP BY ALL
)
JOIN (
    SELECT instructor_id, semester_id, count(enrollment_id) AS enrollment_rows,
        count(DISTINCT student_id) AS students
    FROM course LEFT JOIN enrollment USING (course_id) GROUP BY ALL
) USING (instructor_id, semester_id)
LEFT JOIN (
    SELECT instructor_id, semester_id, sum(end_time - start_time) AS seconds
    FROM ({{valid_meetings}}) GROUP BY ALL
) USING (instructor_id, semester_id)
