SELECT row_id AS grade_id, bad_value,
    (SELECT count(*) FROM enrollment e WHERE e.grade_id = row_id) AS enrollment_rows
FROM ({{check_value_rules}}) WHERE rule = 'grade_point'
