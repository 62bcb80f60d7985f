WITH rosters AS (
    SELECT *, count(*) OVER (PARTITION BY course_id) AS roster_size
    FROM (
        SELECT DISTINCT student_id, course_id, semester_id
        FROM enrollment JOIN course USING (course_id) WHERE student_id IS NOT NULL
    )
)
SELECT a.course_id AS course_id_a, b.course_id AS course_id_b, semester_id,
    count(*) AS shared_students,
    count(*) / (any_value(a.roster_size + b.roster_size) - count(*)) AS jaccard
FROM rosters a JOIN rosters b USING (student_id, semester_id)
WHERE a.course_id < b.course_id
GROUP BY ALL
