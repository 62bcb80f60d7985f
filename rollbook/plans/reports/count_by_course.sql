SELECT course_id, coalesce(e.n, 0) AS enrolled_count, coalesce(w.n, 0) AS waitlist_count
FROM (SELECT course_id, count(*) AS n FROM enrollment GROUP BY ALL) e
FULL JOIN (SELECT course_id, count(*) AS n FROM waitlist GROUP BY ALL) w USING (course_id)
WHERE course_id IS NOT NULL
