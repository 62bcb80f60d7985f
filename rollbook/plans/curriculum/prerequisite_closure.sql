WITH RECURSIVE paths(course_id, required_course_id, distance)
USING KEY (course_id, required_course_id) AS (
    SELECT DISTINCT course_id, prerequisite_course_id, 1 FROM course_prerequisite
    UNION ALL
    SELECT DISTINCT p.course_id, step.prerequisite_course_id, p.distance + 1
    FROM paths p
    JOIN course_prerequisite step ON step.course_id = p.required_course_id
    ANTI JOIN recurring.paths known
        ON known.course_id = p.course_id AND known.required_course_id = step.prerequisite_course_id
)
FROM paths
