WITH RECURSIVE cleaned AS (
    SELECT *, count(*) OVER (PARTITION BY email) AS sharing FROM ({{cleaned_students}})
),
links AS (
    SELECT x.student_id AS a, y.student_id AS b
    FROM cleaned x JOIN cleaned y USING (email) WHERE x.sharing <= 5
    UNION
    SELECT x.student_id, y.student_id
    FROM cleaned x JOIN cleaned y USING (first_name, last_name, major_id)
),
same_person AS (
    SELECT student_id, student_id AS other_id FROM cleaned
    UNION
    SELECT student_id, b FROM same_person JOIN links ON a = other_id
)
SELECT student_id, min(other_id) AS surviving_id, count(*) AS accounts,
    coalesce(sum(n), 0)::BIGINT AS enrollment_rows
FROM same_person
LEFT JOIN (SELECT student_id AS other_id, count(*) AS n FROM enrollment GROUP BY ALL)
    USING (other_id)
GROUP BY student_id
