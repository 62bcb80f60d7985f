SELECT major_id, semester_id,
    count(*) FILTER (term = first_term) AS new_students,
    count(*) FILTER (is_active AND was_active) AS continuing,
    count(*) FILTER (is_active AND NOT was_active AND term > first_term) AS returning_students,
    count(*) FILTER (was_active AND NOT is_active) AS departed,
    count(*) FILTER (is_active) AS headcount
FROM ({{semester_activity}}) JOIN (SELECT DISTINCT * FROM student) USING (student_id)
WHERE is_active OR was_active
GROUP BY ALL
