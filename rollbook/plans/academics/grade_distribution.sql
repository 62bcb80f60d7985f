SELECT *,
    enrollments / sum(enrollments) OVER (PARTITION BY department_id, semester_id, course_level)
        AS share
FROM (
    SELECT department_id, semester_id, course_level, rtrim(r.grade_letter, ' ') AS grade_letter,
        count(*) AS enrollments
    FROM ({{counting_rows}}) r JOIN ({{course_levels}}) USING (course_id)
    GROUP BY ALL
)
