SELECT *, rank() OVER (PARTITION BY major_id ORDER BY gpa DESC) AS class_rank,
    count(*) OVER (PARTITION BY major_id) AS class_size
FROM (
    SELECT student_id, major_id, sum(weight)::BIGINT AS scored_credits,
        (((sum(weight * point) * 1000)::HUGEINT // sum(weight))::INTEGER * 0.001)::DECIMAL(3, 2)
            AS gpa
    FROM ({{counting_rows}}) JOIN (SELECT DISTINCT * FROM student) USING (student_id)
    WHERE weight > 0 AND major_id IS NOT NULL
    GROUP BY student_id, major_id
)
