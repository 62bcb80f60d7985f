SELECT * REPLACE (upper(day_of_week[1]) || lower(rtrim(day_of_week[2:], ' ')) AS day_of_week)
FROM ({{course_meetings}}) m
WHERE lower(rtrim(m.day_of_week, ' ')) IN ({{weekday_names}})
    AND start_time < end_time AND semester_id IS NOT NULL
