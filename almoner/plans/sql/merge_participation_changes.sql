WITH
-- include requests
, firsts AS (
    SELECT * FROM requests
    WHERE entity = 'event_volunteers' AND kind IN ('INSERT', 'UPDATE', 'DELETE')
        AND ev_id IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY ev_id)
),
valid AS (
    SELECT * FROM firsts
    WHERE (kind <> 'INSERT') = (ev_id IN (SELECT ev_id FROM event_volunteers))
        AND (kind = 'DELETE' OR has_event AND has_volunteer AND NOT too_large)
),
tenancies AS (
    SELECT kept.event_id, kept.volunteer_id, NULL::BIGINT AS since, seq AS until
    FROM event_volunteers kept LEFT JOIN valid USING (ev_id)
    UNION ALL
    SELECT event_id, volunteer_id, seq, NULL FROM valid WHERE kind = 'UPDATE'
),
applied AS (
    SELECT * FROM valid WHERE kind <> 'INSERT'
    UNION ALL
    SELECT * FROM valid own
    WHERE kind = 'INSERT' AND NOT EXISTS (
        FROM tenancies
        WHERE event_id = own.event_id AND volunteer_id = own.volunteer_id
            AND coalesce(since < own.seq, true) AND coalesce(own.seq < until, true)
    )
    QUALIFY seq = min(seq) OVER (PARTITION BY event_id, volunteer_id)
)
SELECT *, NULL::BIGINT AS last_seq FROM event_volunteers ANTI JOIN applied USING (ev_id)
UNION ALL
SELECT ev_id, event_id, volunteer_id, participation_status, hours_volunteered::DECIMAL(6, 2), seq
FROM applied WHERE kind <> 'DELETE'
