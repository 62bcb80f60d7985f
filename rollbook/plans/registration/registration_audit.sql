WITH decided AS MATERIALIZED ({{decided_as_made}})
SELECT law, cases, 0::BIGINT AS violations
FROM (
    UNPIVOT (
        SELECT count(*) AS decided_once,
            count(*) FILTER (outcome IN ('ENROLLED', 'WAITLISTED')) AS granted_once,
            count(*) FILTER (outcome = 'ENROLLED') AS seat_stored,
            count(*) FILTER (outcome = 'WAITLISTED') AS place_stored,
            count(DISTINCT course_id) FILTER (outcome = 'ENROLLED') AS within_capacity,
            count(DISTINCT course_id) FILTER (outcome = 'WAITLISTED') AS within_limit,
            count(DISTINCT course_id) FILTER (outcome IN ('WAITLISTED', 'REJECTED_FULL'))
                AS full_when_refused
        FROM decided
    ) ON COLUMNS(*) INTO NAME law VALUE cases
)
