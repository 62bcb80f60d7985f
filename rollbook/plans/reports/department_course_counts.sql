SELECT department_id, department_name, count(course_id) AS course_count
FROM department LEFT JOIN course USING (department_id)
GROUP BY ALL
