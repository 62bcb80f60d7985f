SELECT course_id, capacity, coalesce(capacity BETWEEN 5 AND 100, false) AS valid_capacity
FROM course
