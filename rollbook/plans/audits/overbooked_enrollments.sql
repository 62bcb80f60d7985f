SELECT enrollment_id, course_id, student_id, capacity,
    row_number() OVER (PARTITION BY course_id ORDER BY enrollment_date NULLS LAST, enrollment_id)
        AS seat_no
FROM enrollment JOIN course USING (course_id)
QUALIFY seat_no > capacity
