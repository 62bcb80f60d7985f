-- Decides the distinct requests of "queue", which adds a unique "turn" and "is_unprepared".
WITH screened AS (
    SELECT q.*, capacity, enrolled_count, waitlist_count,
        CASE WHEN is_enrolled THEN 'ALREADY_ENROLLED'
             WHEN is_waitlisted THEN 'ALREADY_WAITLISTED'
             WHEN capacity IS NULL THEN 'COURSE_NOT_FOUND'
             WHEN NOT student_known THEN 'STUDENT_NOT_FOUND'
             WHEN is_unprepared THEN 'MISSING_PREREQUISITE' END AS refusal,
        min(turn) OVER (PARTITION BY course_id, student_id) AS first_turn
    FROM queue q JOIN ({{request_precheck}}) USING (request_id)
),
ranked AS (
    SELECT *,
        dense_rank() OVER (PARTITION BY course_id, refusal ORDER BY first_turn)
            - greatest(capacity - enrolled_count, 0) AS past_last_seat
    FROM screened
)
SELECT *,
    CASE WHEN refusal IS NOT NULL THEN refusal
         WHEN past_last_seat <= 0 THEN if(turn = first_turn, 'ENROLLED', 'ALREADY_ENROLLED')
         WHEN waitlist_count + past_last_seat <= 15
            THEN if(turn = first_turn, 'WAITLISTED', 'ALREADY_WAITLISTED')
         ELSE 'REJECTED_FULL' END AS outcome,
    if(outcome = 'WAITLISTED', waitlist_count + past_last_seat, NULL)::INTEGER AS priority
FROM ranked
