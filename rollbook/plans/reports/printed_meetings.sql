SELECT course_id, schedule_id, day_of_week,
    printf('%02d:%02d', start_time // 3600, start_time // 60 % 60) AS start_time,
    printf('%02d:%02d', end_time // 3600, end_time // 60 % 60) AS end_time
FROM ({{typed_meetings}})
