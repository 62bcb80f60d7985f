SELECT course_id, course_name, semester_name, capacity, enrolled_count, remaining_seats,
    CASE WHEN end_date < TIMESTAMP '2026-06-26 12:00:00' THEN 'Closed'
         WHEN enrolled_count >= capacity THEN 'Full'
         ELSE 'Open' END AS registration_status
FROM ({{course_seats}}) JOIN semester USING (semester_id)
