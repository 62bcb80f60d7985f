SELECT *, row_number() OVER (
        PARTITION BY department_id, semester_id ORDER BY shortfall DESC, course_id
    )::INTEGER AS need_rank
FROM (
    SELECT course_id, department_id, semester_id, count(DISTINCT student_id) AS demand,
        demand - capacity AS shortfall
    FROM (
        SELECT student_id, course_id FROM ({{list_entries}})
        UNION ALL SELECT student_id, course_id FROM registration_request
    ) JOIN course USING (course_id)
    WHERE capacity > 0 AND department_id IS NOT NULL AND semester_id IS NOT NULL
    GROUP BY course_id, department_id, semester_id, capacity HAVING shortfall > 0
)
QUALIFY need_rank <= 3
