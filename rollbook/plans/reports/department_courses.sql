SELECT department_id, department_name, course_id, course_name
FROM department LEFT JOIN course USING (department_id)
