WITH
-- include asked_ids
,
-- include volunteer_levels
SELECT
    volunteer_id,
    (
        SELECT coalesce(sum(hours_volunteered), 0)
        FROM event_volunteers WHERE volunteer_id = asked.volunteer_id
    ) AS total_hours,
    coalesce(level, 'NOT FOUND') AS status
FROM asked_volunteers asked LEFT JOIN levelled USING (volunteer_id)
