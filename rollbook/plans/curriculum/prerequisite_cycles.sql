WITH closure AS ({{prerequisite_closure}})
SELECT there.course_id, min(back.course_id) AS group_id, count(*) AS group_size,
    bool_or(there.course_id = back.course_id AND there.distance = 1) AS requires_itself
FROM closure there
JOIN closure back
    ON back.course_id = there.required_course_id AND back.required_course_id = there.course_id
GROUP BY there.course_id
