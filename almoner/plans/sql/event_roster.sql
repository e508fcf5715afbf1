SELECT
    event_id,
    row_number() OVER (PARTITION BY event_id ORDER BY hours_volunteered DESC NULLS FIRST, ev_id)
        AS position,
    ev_id,
    volunteer_id,
    concat(first_name, ' ', last_name) AS full_name,
    skills,
    participation_status,
    hours_volunteered
FROM event_volunteers JOIN volunteer USING (volunteer_id)
