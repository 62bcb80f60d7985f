-- Every student who was ever active, against every semester.
WITH active AS (
    SELECT DISTINCT student_id, semester_id
    FROM enrollment JOIN course USING (course_id) JOIN semester USING (semester_id)
    WHERE student_id IS NOT NULL
),
grid AS (
    SELECT student_id, unnest((SELECT list(semester_id) FROM semester)) AS semester_id
    FROM (SELECT DISTINCT student_id FROM active)
)
SELECT *, min(term) FILTER (is_active) OVER (PARTITION BY student_id) AS first_term,
    arg_min(semester_id, term) FILTER (is_active) OVER (PARTITION BY student_id)
        AS first_semester_id,
    lag(is_active, 1, false) OVER (PARTITION BY student_id ORDER BY term) AS was_active
FROM (
    SELECT student_id, semester_id, active.student_id IS NOT NULL AS is_active,
        dense_rank() OVER (ORDER BY start_date, semester_id) AS term
    FROM grid JOIN semester USING (semester_id) LEFT JOIN active USING (student_id, semester_id)
)
