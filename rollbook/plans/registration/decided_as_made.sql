WITH queue AS (
    SELECT *, row_number() OVER (ORDER BY requested_at, request_id) AS turn, false AS is_unprepared
    FROM (SELECT DISTINCT * FROM registration_request)
)
FROM ({{decided_in_turn}})
