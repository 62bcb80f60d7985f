WITH terms AS (
    SELECT semester_id, start_date + 364 AS new_start,
        (SELECT max(semester_id) FROM semester) + row_number() OVER (ORDER BY semester_id) AS new_term
    FROM semester WHERE start_date BETWEEN '2026-07-01' AND '2027-06-30'
),
offered AS (FROM course JOIN terms USING (semester_id)),
copies AS (
    SELECT course_id AS old_id, new_term, new_start,
        (SELECT max(course_id) FROM course) + row_number() OVER (ORDER BY course_id) AS new_id
    FROM offered
    WHERE credits IS NOT NULL AND length(rtrim(course_name, ' ')) <= 100 AND capacity BETWEEN 5 AND 100
        AND department_id IN (SELECT department_id FROM department)
        AND instructor_id IN (SELECT instructor_id FROM instructor)
),
slots AS (
    SELECT course_id AS old_id, list_sort(list(DISTINCT schedule_id)) AS ids
    FROM course_schedule GROUP BY ALL
),
required AS (
    SELECT course_id AS old_id, list_sort(list(DISTINCT coalesce(new_id, prerequisite_course_id))) AS ids
    FROM course_prerequisite LEFT JOIN copies ON prerequisite_course_id = copies.old_id
    WHERE prerequisite_course_id IN (SELECT course_id FROM course) GROUP BY course_id
)
SELECT offered.course_id AS source_course_id, new_id IS NOT NULL AS copied, new_id AS course_id,
    copies.new_term AS semester_id, copies.new_start AS start_date,
    if(copied, coalesce(slots.ids, []), NULL) AS schedule_ids,
    if(copied, coalesce(required.ids, []), NULL) AS prerequisite_ids
FROM offered LEFT JOIN copies ON offered.course_id = copies.old_id
    LEFT JOIN slots USING (old_id) LEFT JOIN required USING (old_id)
