SELECT *, capacity - enrolled_count AS remaining_seats
FROM (
    SELECT c.*,
        (SELECT count(*) FROM enrollment e WHERE e.course_id = c.course_id) AS enrolled_count
    FROM course c
)
