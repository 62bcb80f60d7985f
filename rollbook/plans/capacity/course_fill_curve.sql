SELECT course_id, enrollment_date AS valid_from, lead(enrollment_date) OVER days - 1 AS valid_to,
    count(*) AS added, (sum(count(*)) OVER days)::BIGINT AS enrolled_count,
    capacity - enrolled_count AS remaining_seats
FROM enrollment JOIN course USING (course_id)
WHERE enrollment_date IS NOT NULL
GROUP BY course_id, capacity, enrollment_date
WINDOW days AS (PARTITION BY course_id ORDER BY enrollment_date)
