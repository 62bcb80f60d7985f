SELECT 'student_basic_info' AS report_name, count(*) AS row_count FROM ({{student_basic_info}})
UNION ALL SELECT 'department_course_summary', count(*) FROM ({{department_course_summary}})
UNION ALL SELECT 'course_schedule_details', count(*) FROM ({{course_schedule_details}})
UNION ALL SELECT 'course_registration_status', count(*) FROM ({{course_registration_status}})
UNION ALL SELECT 'enrollment_details', count(*) FROM ({{enrollment_details}})
