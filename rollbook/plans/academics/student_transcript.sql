SELECT student_id, semester_id, count(*) AS courses, sum(weight)::BIGINT AS scored_credits,
    sum(weight * point)::DOUBLE / nullif(sum(weight), 0) AS term_gpa,
    (sum(sum(weight * point)) OVER so_far)::DOUBLE / nullif(sum(sum(weight)) OVER so_far, 0)
        AS cumulative_gpa
FROM ({{counting_rows}}) JOIN semester USING (semester_id)
GROUP BY student_id, semester_id, start_date
WINDOW so_far AS (PARTITION BY student_id ORDER BY start_date, semester_id)
