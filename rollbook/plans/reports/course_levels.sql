SELECT course_id, credits,
    CASE WHEN credits >= 4 THEN 'Advanced' WHEN credits = 3 THEN 'Intermediate' ELSE 'Basic' END
        AS course_level
FROM course
