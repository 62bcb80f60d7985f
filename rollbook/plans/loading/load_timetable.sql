SELECT DISTINCT course_id, schedule_id,
    CASE WHEN raw.day_of_week || raw.start_time || raw.end_time IS NULL THEN 'MISSING_VALUE'
         WHEN lower(rtrim(raw.day_of_week, ' ')) NOT IN ({{weekday_names}}) THEN 'BAD_DAY'
         WHEN typed.start_time + typed.end_time IS NULL THEN 'BAD_TIME'
         WHEN course_id NOT IN (SELECT course_id FROM course) THEN 'UNKNOWN_COURSE'
         ELSE 'LOADED' END AS status,
    raw.day_of_week, typed.start_time AS start_seconds, typed.end_time AS end_seconds
FROM course_schedule raw JOIN ({{typed_meetings}}) typed USING (course_id, schedule_id)
