WITH people AS (
    SELECT 'student' AS person_type, student_id AS person_id, major_id AS parent_id, first_name,
        last_name, email, password_text, 50 AS email_width,
        major_id IN (SELECT major_id FROM major) AS parent_known
    FROM student
    UNION
    SELECT 'instructor', instructor_id, department_id, first_name, last_name, email, password_text,
        100, department_id IN (SELECT department_id FROM department)
    FROM instructor
)
SELECT person_type, person_id,
    CASE WHEN parent_id IS NULL OR first_name || last_name || email || password_text IS NULL
            THEN 'MISSING_VALUE'
         WHEN length(rtrim(first_name, ' ')) > 50 OR length(rtrim(last_name, ' ')) > 50
            OR length(rtrim(p.email, ' ')) > email_width OR strlen(password_text) > 228
            THEN 'TOO_LONG'
         WHEN NOT parent_known THEN 'UNKNOWN_PARENT'
         ELSE 'LOADED' END AS status,
    CASE WHEN status = 'LOADED' THEN first_name || ' ' || last_name END AS full_name,
    CASE WHEN status = 'LOADED' THEN p.email END AS email,
    CASE WHEN status = 'LOADED' THEN true END AS password_ok
FROM people p
