WITH
-- include requests
, calls AS (
    SELECT
        *,
        if(hours_omitted, 0, hours_volunteered) AS worked,
        has_event AND has_volunteer AND coalesce(abs(worked) <= 9999.99, true) AS sound,
        EXISTS (
            FROM event_volunteers WHERE event_id = own.event_id AND volunteer_id = own.volunteer_id
        ) AS pair_stored
    FROM requests own WHERE kind = 'REGISTER'
),
judged AS (
    SELECT
        *,
        CASE
            WHEN pair_stored
                OR seq > min(seq) FILTER (sound) OVER (PARTITION BY event_id, volunteer_id)
                THEN 'ALREADY_REGISTERED'
            WHEN sound THEN 'REGISTERED'
            ELSE 'FAILED'
        END AS outcome
    FROM calls
)
SELECT
    seq,
    event_id,
    volunteer_id,
    outcome,
    (SELECT coalesce(max(ev_id), 0) FROM event_volunteers) + row_number() OVER (ORDER BY seq)
        AS ev_id,
    'ASSIGNED' AS participation_status,
    worked::DECIMAL(6, 2) AS hours_volunteered
FROM judged WHERE outcome = 'REGISTERED'
UNION ALL BY NAME
SELECT seq, event_id, volunteer_id, outcome FROM judged WHERE outcome <> 'REGISTERED'
