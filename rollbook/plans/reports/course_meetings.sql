SELECT m.*, semester_id, instructor_id FROM ({{typed_meetings}}) m JOIN course USING (course_id)
