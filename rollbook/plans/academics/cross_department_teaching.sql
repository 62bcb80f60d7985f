SELECT *, credit_hours / nullif(sum(credit_hours) OVER (PARTITION BY teaching_department_id), 0)
    AS share_of_teaching
FROM (
    SELECT m.department_id AS home_department_id, c.department_id AS teaching_department_id,
        count(*) AS enrollments, count(DISTINCT student_id) AS students,
        sum(if(credits > 0, credits, 0))::BIGINT AS credit_hours
    FROM (SELECT DISTINCT student_id, course_id FROM enrollment)
    JOIN (SELECT DISTINCT * FROM student) USING (student_id)
    JOIN major m USING (major_id)
    JOIN course c USING (course_id)
    WHERE m.department_id IS NOT NULL AND c.department_id IS NOT NULL
    GROUP BY ALL
)
