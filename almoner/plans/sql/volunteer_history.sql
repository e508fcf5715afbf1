WITH
-- include asked_ids
,
-- include volunteer_levels
, entries AS (
    SELECT * FROM event_volunteers JOIN project_events USING (event_id)
    SEMI JOIN volunteer USING (volunteer_id)
)
SELECT
    volunteer_id,
    row_number() OVER (PARTITION BY volunteer_id ORDER BY entries.event_date NULLS LAST, ev_id)
        AS position,
    level IS NOT NULL AS found,
    full_name,
    ev_id,
    name AS event_name,
    strftime(entries.event_date, '%Y-%m-%d') AS event_date,
    participation_status,
    hours_volunteered,
    level AS status
FROM asked_volunteers LEFT JOIN levelled USING (volunteer_id) LEFT JOIN entries USING (volunteer_id)
