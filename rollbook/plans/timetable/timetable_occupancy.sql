WITH occupied AS MATERIALIZED (
    SELECT DISTINCT course_id, semester_id, day_of_week, n
    FROM (SELECT *, unnest(range(48)) AS n FROM ({{valid_meetings}}))
    WHERE start_time < (n + 1) * 1800 AND end_time > n * 1800
)
SELECT semester_id, day_of_week, printf('%02d:%02d', n // 2, n % 2 * 30) AS half_hour,
    count(DISTINCT course_id) AS courses, count(DISTINCT student_id) AS students
FROM occupied LEFT JOIN enrollment USING (course_id)
GROUP BY ALL
