WITH
-- include requests
, judged AS (
    SELECT
        seq,
        ev_id,
        event_id,
        volunteer_id,
        CASE
            WHEN NOT (has_event AND has_volunteer) THEN 'NO_PARENT'
            WHEN seq > min(seq) OVER (PARTITION BY event_id, volunteer_id) OR EXISTS (
                FROM event_volunteers
                WHERE event_id = own.event_id AND volunteer_id = own.volunteer_id
            ) THEN 'ALREADY_REGISTERED'
            ELSE 'ACCEPTED'
        END AS verdict
    FROM requests own WHERE kind = 'INSERT' AND entity = 'event_volunteers'
)
SELECT *, if(verdict = 'ALREADY_REGISTERED', -20004, NULL) AS error_code FROM judged
