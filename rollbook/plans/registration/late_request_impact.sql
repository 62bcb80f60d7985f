SELECT course_id, student_id, made.outcome AS outcome_by_request,
    arrived.outcome AS outcome_by_arrival
FROM (FROM ({{decided_as_made}}) WHERE turn = first_turn) made
JOIN (FROM ({{decided_on_arrival}}) WHERE turn = first_turn) arrived USING (course_id, student_id)
WHERE made.outcome <> arrived.outcome
