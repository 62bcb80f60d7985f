SELECT department_id, count(*) AS course_count,
    string_agg(course_name, ', ' ORDER BY course_id) AS course_list
FROM course WHERE department_id IS NOT NULL
GROUP BY ALL
