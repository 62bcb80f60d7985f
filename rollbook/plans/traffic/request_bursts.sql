WITH loads AS (
    SELECT *, count(*) OVER (
        PARTITION BY student_id ORDER BY epoch_us(requested_at) RANGE 59999999 PRECEDING
    ) AS recent
    FROM (SELECT DISTINCT * FROM registration_request WHERE student_id IS NOT NULL)
)
SELECT student_id, max(recent) AS peak_requests,
    first(requested_at ORDER BY recent DESC, requested_at) AS peak_at,
    count(*) AS total_requests, count(DISTINCT course_id) AS distinct_courses
FROM loads
GROUP BY student_id HAVING peak_requests >= 20
