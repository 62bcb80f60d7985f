WITH graded_rows AS (FROM ({{counting_rows}}) WHERE course_known AND point IS NOT NULL)
SELECT course_id, count(*) AS graded, avg(point) AS mean_point,
    median(point::DOUBLE) AS median_point, stddev_samp(point) AS stddev_point,
    avg((point = 0)::INTEGER) AS fail_share, any_value(mean) AS department_mean
FROM graded_rows
LEFT JOIN (SELECT department_id, avg(point) AS mean FROM graded_rows GROUP BY ALL)
    USING (department_id)
GROUP BY course_id
