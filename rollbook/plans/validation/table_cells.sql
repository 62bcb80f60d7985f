-- Every value of every table as text, one per row.
SELECT t AS table_name, n AS row_no, a AS row_id, b::BIGINT AS second_id,
    c AS column_name, v AS cell
FROM (
    FROM (SELECT 'department', row_number() OVER (), department_id AS a,
            NULL AS b, COLUMNS(*)::VARCHAR FROM department) AS r(t, n)
        UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE (t, n, a, b))))
    UNION ALL
    FROM (SELECT 'major', row_number() OVER (), major_id AS a,
            NULL AS b, COLUMNS(*)::VARCHAR FROM major) AS r(t, n)
        UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE (t, n, a, b))))
    UNION ALL
    FROM (SELECT 'semester', row_number() OVER (), semester_id AS a,
            NULL AS b, COLUMNS(*)::VARCHAR FROM semester) AS r(t, n)
        UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE (t, n, a, b))))
    UNION ALL
    FROM (SELECT 'grade', row_number() OVER (), grade_id AS a,
            NULL AS b, COLUMNS(*)::VARCHAR FROM grade) AS r(t, n)
        UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE (t, n, a, b))))
    UNION ALL
    FROM (SELECT 'student', row_number() OVER (), student_id AS a,
            NULL AS b, COLUMNS(*)::VARCHAR FROM student) AS r(t, n)
        UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE (t, n, a, b))))
    UNION ALL
    FROM (SELECT 'instructor', row_number() OVER (), instructor_id AS a,
            NULL AS b, COLUMNS(*)::VARCHAR FROM instructor) AS r(t, n)
        UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE (t, n, a, b))))
    UNION ALL
    FROM (SELECT 'course', row_number() OVER (), course_id AS a,
            NULL AS b, COLUMNS(*)::VARCHAR FROM course) AS r(t, n)
        UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE (t, n, a, b))))
    UNION ALL
    FROM (SELECT 'course_schedule', row_number() OVER (), course_id AS a,
            schedule_id AS b, COLUMNS(*)::VARCHAR FROM course_schedule) AS r(t, n)
        UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE (t, n, a, b))))
    UNION ALL
    FROM (SELECT 'course_prerequisite', row_number() OVER (), course_id AS a,
            prerequisite_course_id AS b, COLUMNS(*)::VARCHAR FROM course_prerequisite) AS r(t, n)
        UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE (t, n, a, b))))
    UNION ALL
    FROM (SELECT 'enrollment', row_number() OVER (), enrollment_id AS a,
            NULL AS b, COLUMNS(*)::VARCHAR FROM enrollment) AS r(t, n)
        UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE (t, n, a, b))))
    UNION ALL
    FROM (SELECT 'waitlist', row_number() OVER (), waitlist_id AS a,
            NULL AS b, COLUMNS(*)::VARCHAR FROM waitlist) AS r(t, n)
        UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE (t, n, a, b))))
)
