SELECT first_semester_id AS cohort_semester_id, semester_id,
    (term - first_term)::INTEGER AS semesters_since, count(*) AS cohort_size,
    count(*) FILTER (is_active) AS retained, avg(is_active::INTEGER) AS retention
FROM ({{semester_activity}}) WHERE term >= first_term
GROUP BY ALL
