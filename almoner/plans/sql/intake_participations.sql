WITH
-- include requests
, checked AS (
    SELECT
        *,
        CASE
            WHEN ev_id IS NULL OR event_id IS NULL OR volunteer_id IS NULL THEN 'MISSING'
            WHEN too_large THEN 'TOO_LARGE'
            WHEN NOT (has_event AND has_volunteer) THEN 'NO_PARENT'
        END AS row_fault
    FROM requests WHERE kind = 'INSERT' AND entity = 'event_volunteers'
),
keyed AS (
    SELECT
        *,
        CASE
            WHEN row_fault IS NOT NULL THEN row_fault
            WHEN ev_id IN (SELECT ev_id FROM event_volunteers)
                OR seq > min(seq) OVER (PARTITION BY ev_id, row_fault) THEN 'DUPLICATE_KEY'
        END AS fault,
        EXISTS (
            FROM event_volunteers WHERE event_id = own.event_id AND volunteer_id = own.volunteer_id
        ) AS pair_stored
    FROM checked own
)
SELECT
    seq,
    ev_id,
    event_id,
    volunteer_id,
    CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN pair_stored OR seq > min(seq) OVER (PARTITION BY event_id, volunteer_id, fault)
            THEN 'ALREADY_REGISTERED'
        ELSE 'ACCEPTED'
    END AS verdict,
    if(verdict = 'ALREADY_REGISTERED', -20004, NULL) AS error_code
FROM keyed
