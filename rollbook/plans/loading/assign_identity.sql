SELECT enrollment_id, enrollment_date,
    row_number() OVER (ORDER BY enrollment_date NULLS LAST, enrollment_id) AS new_id
FROM enrollment
