SELECT course_id, s.enrolled_count + newly_enrolled AS enrolled_count,
    coalesce(n.waitlist_count, 0) + newly_waitlisted AS waitlist_count,
    s.remaining_seats - newly_enrolled AS remaining_seats,
    if(s.registration_status = 'Open' AND filled_at IS NOT NULL, 'Full', s.registration_status)
        AS registration_status
FROM ({{course_registration_status}}) s
JOIN ({{registration_demand_report}}) USING (course_id)
LEFT JOIN ({{count_by_course}}) n USING (course_id)
