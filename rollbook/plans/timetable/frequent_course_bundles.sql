WITH RECURSIVE baskets AS (
    SELECT DISTINCT student_id, semester_id, course_id FROM enrollment JOIN course USING (course_id)
),
subsets AS (
    SELECT student_id, semester_id, [course_id] AS course_ids FROM baskets
    UNION ALL
    SELECT student_id, semester_id, list_append(course_ids, course_id)
    FROM subsets JOIN baskets USING (student_id, semester_id)
    WHERE course_id > course_ids[-1]
)
SELECT course_ids, semester_id, len(course_ids)::INTEGER AS bundle_size, count(*) AS students
FROM subsets WHERE len(course_ids) >= 3
GROUP BY ALL HAVING students >= 10
