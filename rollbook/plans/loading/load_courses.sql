SELECT course_id,
    CASE WHEN semester_id IS NULL OR department_id IS NULL OR instructor_id IS NULL
            OR course_name IS NULL OR c.credits IS NULL OR capacity IS NULL THEN 'MISSING_VALUE'
         WHEN length(rtrim(course_name, ' ')) > 100 THEN 'TOO_LONG'
         WHEN capacity NOT BETWEEN 5 AND 100 THEN 'BAD_CAPACITY'
         WHEN semester_id NOT IN (SELECT semester_id FROM semester)
            OR department_id NOT IN (SELECT department_id FROM department)
            OR instructor_id NOT IN (SELECT instructor_id FROM instructor) THEN 'UNKNOWN_PARENT'
         ELSE 'LOADED' END AS status,
    course_name, c.credits, capacity, course_level
FROM course c JOIN ({{course_levels}}) USING (course_id)
