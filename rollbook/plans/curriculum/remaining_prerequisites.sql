WITH RECURSIVE missing AS (
    SELECT student_id, course_id, course_id AS reached FROM waitlist
    WHERE student_id IS NOT NULL AND course_id IS NOT NULL
    UNION
    SELECT m.student_id, m.course_id, prerequisite_course_id
    FROM missing m
    JOIN course_prerequisite p ON p.course_id = reached
    ANTI JOIN (FROM enrollment JOIN grade USING (grade_id) WHERE grade_point > 0) passed
        ON passed.student_id = m.student_id AND passed.course_id = prerequisite_course_id
)
SELECT student_id, m.course_id, count(*) - 1 AS missing_courses,
    coalesce(sum(credits) FILTER (credits > 0 AND reached <> m.course_id), 0)::BIGINT
        AS missing_credits
FROM (SELECT DISTINCT * FROM missing) m LEFT JOIN course c ON c.course_id = reached
GROUP BY ALL
