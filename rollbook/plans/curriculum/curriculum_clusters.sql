WITH RECURSIVE links AS (
    SELECT unnest([course_id, prerequisite_course_id]) AS a,
        unnest([prerequisite_course_id, course_id]) AS b
    FROM course_prerequisite
    WHERE course_id IN (SELECT course_id FROM course)
        AND prerequisite_course_id IN (SELECT course_id FROM course)
),
spread AS (
    SELECT course_id, course_id AS origin FROM course
    UNION
    SELECT b, origin FROM spread JOIN links ON a = course_id WHERE origin < b
)
SELECT course_id, cluster_id, count(*) OVER whole AS cluster_size,
    count(DISTINCT department_id) OVER whole AS cluster_departments
FROM (SELECT course_id, min(origin) AS cluster_id FROM spread GROUP BY ALL)
JOIN course USING (course_id)
WINDOW whole AS (PARTITION BY cluster_id)
