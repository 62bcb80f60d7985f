SELECT DISTINCT course_id, schedule_id, day_of_week,
    CASE WHEN regexp_full_match(start_time, '(\d|[01]\d|2[0-3])(:[0-5]\d){1,2}')
        THEN epoch(try_cast(start_time AS TIME))::INTEGER END AS start_time,
    CASE WHEN regexp_full_match(end_time, '(\d|[01]\d|2[0-3])(:[0-5]\d){1,2}')
        THEN epoch(try_cast(end_time AS TIME))::INTEGER END AS end_time
FROM course_schedule
