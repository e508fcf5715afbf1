WITH
-- include requests
,
-- include volunteer_levels
, counted AS (
    SELECT seq, volunteer_id, coalesce(hours_volunteered, 0) AS added
    FROM requests ANTI JOIN event_volunteers USING (event_id, volunteer_id)
    WHERE kind = 'INSERT' AND entity = 'event_volunteers'
        AND has_event AND has_volunteer AND abs(added) <= 9999.99
    QUALIFY seq = min(seq) OVER (PARTITION BY event_id, volunteer_id)
),
progress AS (
    SELECT
        seq,
        volunteer_id,
        level AS opening_level,
        worked + sum(added) OVER (PARTITION BY volunteer_id ORDER BY seq) AS total,
        ['BEGINNER', 'ACTIVE', 'EXPERIENCED', 'EXPERT']
            [1 + (total >= 10)::INT + (total >= 50)::INT + (total >= 100)::INT] AS new_status
    FROM counted JOIN levelled USING (volunteer_id)
)
SELECT
    seq,
    volunteer_id,
    lag(new_status, 1, opening_level) OVER (PARTITION BY volunteer_id ORDER BY seq) AS old_status,
    new_status,
    total AS total_hours
FROM progress
QUALIFY old_status <> new_status
