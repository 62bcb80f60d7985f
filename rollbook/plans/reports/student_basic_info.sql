SELECT DISTINCT student_id, first_name || ' ' || last_name AS full_name, email, major_name,
    department_name
FROM student JOIN major USING (major_id) JOIN department USING (department_id)
