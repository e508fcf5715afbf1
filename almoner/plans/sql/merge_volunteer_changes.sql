WITH RECURSIVE
-- include requests
, valid AS (
    SELECT *, volunteer_id AS id, has_volunteer AS was_stored
    FROM requests
    WHERE entity = 'volunteer' AND volunteer_id IS NOT NULL AND (
        kind = 'DELETE' AND volunteer_id NOT IN (SELECT volunteer_id FROM event_volunteers)
        OR kind IN ('INSERT', 'UPDATE')
            AND first_name IS NOT NULL AND last_name IS NOT NULL AND NOT too_large
    )
),
-- include key_walk
SELECT *, NULL::BIGINT AS last_seq FROM volunteer ANTI JOIN last_applied USING (volunteer_id)
UNION ALL
SELECT
    volunteer_id, first_name, last_name, phone, email, skills, availability,
    coalesce(registration_date, if(kind = 'INSERT', received_at, NULL)),
    seq
FROM last_applied WHERE kind <> 'DELETE'
