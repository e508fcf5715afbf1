WITH
-- include requests
, checked AS (
    SELECT
        *,
        CASE
            WHEN volunteer_id IS NULL OR first_name IS NULL OR last_name IS NULL THEN 'MISSING'
            WHEN too_large THEN 'TOO_LARGE'
        END AS fault
    FROM requests WHERE kind = 'INSERT' AND entity = 'volunteer'
)
SELECT
    seq,
    volunteer_id,
    first_name,
    last_name,
    coalesce(registration_date, received_at) AS registration_date,
    CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN has_volunteer OR seq > min(seq) OVER (PARTITION BY volunteer_id, fault)
            THEN 'DUPLICATE_KEY'
        ELSE 'ACCEPTED'
    END AS verdict
FROM checked
