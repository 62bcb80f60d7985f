SELECT department_id, department_name, count(course_id) AS course_count,
    string_agg(course_name, ', ' ORDER BY course_id) AS course_list
FROM department LEFT JOIN course USING (department_id)
GROUP BY ALL
