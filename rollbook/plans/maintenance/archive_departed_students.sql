WITH activity AS (
    SELECT student_id, greatest(enrollment_date, end_date) AS day, 1 AS stored
    FROM enrollment LEFT JOIN course USING (course_id) LEFT JOIN semester USING (semester_id)
    UNION ALL
    SELECT student_id, request_date, 1 FROM waitlist
    UNION ALL
    SELECT student_id, requested_at::DATE, 0 FROM registration_request
), students AS (
    SELECT student_id, max(day) AS last_active, coalesce(sum(stored), 0)::BIGINT AS stored,
        coalesce(max(day) < DATE '2025-06-26', false) AS archived
    FROM (SELECT DISTINCT student_id FROM student) LEFT JOIN activity USING (student_id)
    GROUP BY student_id
)
SELECT student_id, last_active, archived,
    if(archived, 0, stored) AS live_rows, if(archived, stored, 0) AS archived_rows
FROM students
