SELECT e.student_id, e.course_id, prerequisite_course_id,
    CASE WHEN count(attempt.enrollment_id) = 0 THEN 'NEVER_TAKEN'
         WHEN count(grade_point) > 0 THEN 'FAILED'
         ELSE 'UNGRADED' END AS reason
FROM enrollment e
JOIN course_prerequisite p ON p.course_id = e.course_id AND prerequisite_course_id <> p.course_id
LEFT JOIN ({{enrollment_grades}}) attempt
    ON attempt.student_id = e.student_id AND attempt.course_id = prerequisite_course_id
WHERE e.student_id IS NOT NULL
GROUP BY ALL HAVING coalesce(max(grade_point), 0) <= 0
