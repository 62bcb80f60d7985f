SELECT request_id, student_id, course_id, requested_at, outcome,
    -- The message that the student sees.
    CASE outcome
        WHEN 'ALREADY_ENROLLED' THEN 'Already enrolled in the course.'
        WHEN 'ALREADY_WAITLISTED' THEN 'Already on the waitlist for this course.'
        WHEN 'COURSE_NOT_FOUND' THEN 'Course not found'
        WHEN 'STUDENT_NOT_FOUND' THEN 'Student not found'
        WHEN 'ENROLLED' THEN 'Successfully enrolled in the course.'
        WHEN 'WAITLISTED' THEN 'Course is full; you have been added to the waitlist.'
        WHEN 'REJECTED_FULL' THEN 'Course and waitlist are both full. Registration failed.'
    END AS message,
    priority
FROM ({{decided_as_made}})
