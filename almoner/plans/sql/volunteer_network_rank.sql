WITH RECURSIVE links AS MATERIALIZED (
    SELECT event_id, volunteer_id, count(*) OVER (PARTITION BY volunteer_id) AS events_attended
    FROM event_volunteers WHERE participation_status = 'PRESENT'
    GROUP BY event_id, volunteer_id
),
scores AS (
    SELECT DISTINCT 0 AS step, volunteer_id, events_attended, 1::DOUBLE AS score FROM links
    UNION ALL
    SELECT step + 1, volunteer_id, events_attended, 0.15 + 0.85 * sum(received)
    FROM (
        SELECT *, avg(score / events_attended) OVER (PARTITION BY event_id) AS received
        FROM scores JOIN links USING (volunteer_id, events_attended)
        WHERE step < 10
    )
    GROUP BY step, volunteer_id, events_attended
)
SELECT volunteer_id, events_attended, score FROM scores WHERE step = 10
