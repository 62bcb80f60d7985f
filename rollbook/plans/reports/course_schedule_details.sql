SELECT o.*, day_of_week, start_time, end_time
FROM ({{course_offerings}}) o JOIN ({{printed_meetings}}) USING (course_id)
