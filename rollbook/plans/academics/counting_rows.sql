-- The latest row of each pair, with its course and grade where known.
SELECT student_id, course_id, semester_id, department_id, c.course_id IS NOT NULL AS course_known,
    grade_letter, if(grade_point BETWEEN 0 AND 4, grade_point, NULL) AS point,
    if(credits > 0 AND point IS NOT NULL, credits, 0)::BIGINT AS weight
FROM (
    FROM enrollment WHERE student_id IS NOT NULL AND course_id IS NOT NULL
    QUALIFY enrollment_id = max(enrollment_id) OVER (PARTITION BY student_id, course_id)
)
LEFT JOIN course c USING (course_id)
LEFT JOIN grade USING (grade_id)
