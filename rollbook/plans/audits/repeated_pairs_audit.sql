SELECT l.student_id, l.course_id,
    count(*) FILTER (list_name = 'enrollment') AS enrollment_rows,
    count(*) FILTER (list_name = 'waitlist') AS waitlist_rows,
    count(DISTINCT grade_id) AS distinct_grades,
    min(entry_date) AS first_date, max(entry_date) AS last_date
FROM ({{list_entries}}) l
LEFT JOIN (SELECT 'enrollment' AS list_name, enrollment_id AS row_id, grade_id FROM enrollment)
    USING (list_name, row_id)
WHERE l.student_id IS NOT NULL AND l.course_id IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
