SELECT enrollment_id, first_name || ' ' || last_name AS instructor_name,
    coalesce(course_level, 'Basic') AS course_level,
    coalesce(valid_capacity, false) AS valid_capacity, valid_grade_point
FROM enrollment
JOIN ({{grade_point_validity}}) USING (enrollment_id)
LEFT JOIN course USING (course_id)
LEFT JOIN ({{course_levels}}) USING (course_id)
LEFT JOIN ({{capacity_validity}}) USING (course_id)
LEFT JOIN (SELECT DISTINCT * FROM instructor) USING (instructor_id)
