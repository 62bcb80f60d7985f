SELECT DISTINCT student_id, major_id,
    nullif(lower(trim(COLUMNS('first_name|last_name|email'), ' ')), '')
FROM student
