WITH named AS (
    SELECT *, first_name || ' ' || last_name AS whole,
        [whole[:n - 1] || whole[n + 1:] FOR n IN range(1, length(whole) + 1)] AS shortened
    FROM ({{cleaned_students}})
)
SELECT a.student_id AS student_id_a, b.student_id AS student_id_b,
    (a.whole <> b.whole)::INTEGER AS name_distance, coalesce(a.email = b.email, false) AS same_email
FROM named a JOIN named b ON a.major_id = b.major_id AND a.student_id < b.student_id
WHERE CASE length(a.whole) - length(b.whole)
    WHEN 1 THEN list_contains(a.shortened, b.whole)
    WHEN -1 THEN list_contains(b.shortened, a.whole)
    WHEN 0 THEN list_bool_or([pair[1] = pair[2] FOR pair IN list_zip(a.shortened, b.shortened)])
END
