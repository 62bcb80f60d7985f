WITH taken AS (
    SELECT *, count(*) OVER (PARTITION BY student_id) AS courses
    FROM (SELECT DISTINCT student_id, course_id FROM enrollment WHERE course_id IS NOT NULL)
)
SELECT a.student_id AS student_id_a, b.student_id AS student_id_b, count(*) AS shared_courses,
    count(*) / (any_value(a.courses + b.courses) - count(*)) AS jaccard
FROM taken a JOIN taken b ON a.course_id = b.course_id AND a.student_id < b.student_id
GROUP BY ALL HAVING shared_courses >= 6 AND jaccard >= 0.5
