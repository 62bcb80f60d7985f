SELECT enrollment_id, student_id, semester_id, (enrollment_date - end_date)::INTEGER AS days_late,
    (SELECT min(s.semester_id) FROM semester s
     WHERE enrollment_date BETWEEN s.start_date AND s.end_date) AS dated_in_semester_id
FROM enrollment JOIN course USING (course_id) JOIN semester USING (semester_id)
WHERE enrollment_date > end_date
