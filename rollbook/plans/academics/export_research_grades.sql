WITH taken AS (
    SELECT student_id, course_id, semester_id, min(enrollment_date) AS first_date,
        first(grade_id ORDER BY enrollment_id DESC) AS grade_id
    FROM enrollment JOIN course USING (course_id)
    GROUP BY ALL
), people AS (
    SELECT student_id, major_id, department_id, year(min(first_date))::INT AS entry_year
    FROM taken JOIN student USING (student_id) LEFT JOIN major USING (major_id)
    GROUP BY ALL
), without_rare_majors AS (
    SELECT * REPLACE (if(count(*) OVER alike >= 5, major_id, NULL) AS major_id)
    FROM people
    WINDOW alike AS (PARTITION BY major_id, department_id, entry_year)
), without_rare_departments AS (
    SELECT * REPLACE (if(count(*) OVER alike >= 5, department_id, NULL) AS department_id)
    FROM without_rare_majors
    WINDOW alike AS (PARTITION BY major_id, department_id, entry_year)
), shown AS (
    FROM without_rare_departments
    QUALIFY count(*) OVER (PARTITION BY major_id, department_id, entry_year) >= 5
), padded_keys AS (
    SELECT pad, unhex(string_agg(
        printf('%02x', xor(ascii('not-a-real-key-3'[place]), pad)), '' ORDER BY place
    )) AS padded
    FROM (SELECT pad, unnest(range(1, 65)) AS place FROM (VALUES (54), (92)) AS pads(pad))
    GROUP BY pad
)
SELECT
    sha256((SELECT padded FROM padded_keys WHERE pad = 92) || unhex(
        sha256((SELECT padded FROM padded_keys WHERE pad = 54) || encode(student_id::VARCHAR))
    )) AS pseudonym,
    course_id, major_id, department_id, entry_year, semester_id, grade_point
FROM taken JOIN shown USING (student_id) LEFT JOIN grade USING (grade_id)
