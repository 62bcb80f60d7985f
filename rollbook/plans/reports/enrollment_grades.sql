SELECT e.*, rpad(grade_letter, greatest(length(grade_letter), 2)::INTEGER, ' ') AS grade_letter,
    grade_point
FROM enrollment e LEFT JOIN grade USING (grade_id)
