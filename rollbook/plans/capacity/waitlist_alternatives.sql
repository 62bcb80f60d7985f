WITH offerings AS (
    SELECT *, nullif(lower(trim(course_name, ' ')), '') AS subject
    FROM ({{course_seats}}) JOIN semester USING (semester_id)
)
SELECT waitlist_id, own.course_id, other.course_id AS alternative_course_id,
    other.remaining_seats AS free_seats
FROM waitlist w
JOIN offerings own ON own.course_id = w.course_id
LEFT JOIN (FROM offerings WHERE remaining_seats > 0) other
    ON other.department_id = own.department_id AND other.subject = own.subject
    AND other.course_id <> own.course_id AND other.start_date >= own.start_date
QUALIFY row_number() OVER (
    PARTITION BY waitlist_id ORDER BY other.start_date, other.remaining_seats DESC, other.course_id
) = 1
