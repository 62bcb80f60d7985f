WITH meetings AS ({{valid_meetings}})
SELECT a.course_id AS course_id_a, a.schedule_id AS schedule_id_a, b.course_id AS course_id_b,
    b.schedule_id AS schedule_id_b, instructor_id, semester_id, day_of_week,
    least(a.end_time, b.end_time) - greatest(a.start_time, b.start_time) AS overlap_seconds
FROM meetings a JOIN meetings b USING (instructor_id, semester_id, day_of_week)
WHERE a.course_id < b.course_id AND overlap_seconds > 0
