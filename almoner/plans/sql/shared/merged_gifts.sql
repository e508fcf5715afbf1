valid AS (
    SELECT *, donation_id AS id, donation_id IN (SELECT donation_id FROM donation) AS was_stored
    FROM requests
    WHERE entity = 'donation' AND donation_id IS NOT NULL AND (
        kind = 'DELETE'
        OR kind IN ('INSERT', 'UPDATE') AND coalesce(amount > 0, true)
            AND has_donor AND has_project AND NOT too_large
    )
),
-- include key_walk
, merged_gifts AS (
    SELECT *, NULL::BIGINT AS last_seq FROM donation ANTI JOIN last_applied USING (donation_id)
    UNION ALL
    SELECT
        donation_id,
        donor_id,
        project_id,
        coalesce(donation_date, if(kind = 'INSERT', received_at, NULL)),
        amount,
        payment_method,
        coalesce(status, if(kind = 'INSERT', if(amount >= 1000000, 'MAJOR', 'RECEIVED'), NULL)),
        donation_comment,
        seq
    FROM last_applied WHERE kind <> 'DELETE'
)
