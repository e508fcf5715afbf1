SELECT
    row_number() OVER (ORDER BY hours_volunteered DESC NULLS FIRST, ev_id) AS position,
    ev_id,
    event_id,
    name AS event_name,
    event_date,
    volunteer_id,
    concat(first_name, ' ', last_name) AS volunteer_name,
    participation_status,
    hours_volunteered
FROM event_volunteers JOIN project_events USING (event_id) JOIN volunteer USING (volunteer_id)
WHERE participation_status = 'PRESENT' AND name ILIKE '%day%' AND volunteer_name ILIKE '%mar%'
