WITH decided AS MATERIALIZED ({{decided_as_made}}),
sections AS (
    SELECT course_id, capacity,
        (department_id, semester_id, lower(trim(course_name, ' '))) AS subject
    FROM course
    WHERE department_id IS NOT NULL AND semester_id IS NOT NULL AND trim(course_name, ' ') <> ''
),
claims AS (
    SELECT student_id, course_id FROM enrollment
    UNION ALL SELECT student_id, course_id FROM waitlist
    UNION ALL SELECT student_id, course_id FROM decided WHERE outcome IN ('ENROLLED', 'WAITLISTED')
),
turned_away AS (
    SELECT request_id, student_id, course_id, subject, turn
    FROM decided JOIN sections USING (course_id)
    ANTI JOIN (SELECT student_id, subject FROM claims JOIN sections USING (course_id))
        USING (student_id, subject)
    WHERE outcome = 'REJECTED_FULL'
    QUALIFY turn = min(turn) OVER (PARTITION BY student_id, subject)
),
spare_seats AS (
    SELECT course_id AS offered_course_id, subject,
        unnest(range(capacity - (SELECT count(*) FROM claims c WHERE c.course_id = s.course_id)))
    FROM sections s WHERE capacity BETWEEN 5 AND 100
)
SELECT request_id, student_id, course_id, offered_course_id
FROM (SELECT *, row_number() OVER (PARTITION BY subject ORDER BY turn) AS n FROM turned_away)
JOIN (
    SELECT *, row_number() OVER (PARTITION BY subject ORDER BY offered_course_id) AS n
    FROM spare_seats
) USING (subject, n)
