SELECT enrollment_id, grade_point,
    coalesce(round(grade_point, 2) BETWEEN 0 AND 4, false) AS valid_grade_point
FROM enrollment LEFT JOIN grade USING (grade_id)
