SELECT request_id, is_enrolled, is_waitlisted,
    EXISTS (FROM student s WHERE s.student_id = f.student_id) AS student_known,
    capacity, enrolled_count, waitlist_count
FROM ({{request_pair_flags}}) f JOIN ({{request_capacities}}) USING (request_id)
