SELECT CASE grouping(semester_id, department_id)
        WHEN 0 THEN 'department' WHEN 1 THEN 'semester' ELSE 'total' END AS grouping_level,
    semester_id, department_id, count(*) AS courses, sum(capacity)::BIGINT AS seats,
    sum(c.enrolled_count)::BIGINT AS enrolled, sum(coalesce(waitlist_count, 0))::BIGINT AS waiting,
    sum(greatest(remaining_seats, 0))::BIGINT AS free_seats,
    count(*) FILTER (remaining_seats <= 0) AS full_courses, enrolled / seats AS utilization
FROM ({{course_seats}}) c LEFT JOIN ({{count_by_course}}) USING (course_id)
WHERE capacity > 0
GROUP BY ROLLUP (semester_id, department_id) HAVING courses > 0
