WITH RECURSIVE closure AS ({{prerequisite_closure}}),
stuck AS (
    SELECT course_id FROM closure
    WHERE required_course_id IN (SELECT course_id FROM closure WHERE course_id = required_course_id)
),
walks AS (
    SELECT course_id, course_id AS reached, 0 AS steps FROM course ANTI JOIN stuck USING (course_id)
    UNION
    SELECT w.course_id, prerequisite_course_id, steps + 1
    FROM walks w JOIN course_prerequisite p ON p.course_id = reached
)
SELECT course_id, max(steps) IS NULL AS blocked, max(steps) AS depth
FROM course LEFT JOIN walks USING (course_id)
GROUP BY course_id
