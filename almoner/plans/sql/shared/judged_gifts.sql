checked_gifts AS (
    SELECT
        *,
        CASE
            WHEN amount <= 0 THEN 'NOT_POSITIVE'
            WHEN donation_id IS NULL OR donor_id IS NULL OR project_id IS NULL THEN 'MISSING'
            WHEN too_large THEN 'TOO_LARGE'
            WHEN NOT (has_donor AND has_project) THEN 'NO_PARENT'
        END AS fault
    FROM requests WHERE kind = 'INSERT' AND entity = 'donation'
),
judged_gifts AS (
    SELECT
        *,
        CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN donation_id IN (SELECT donation_id FROM donation)
                OR seq > min(seq) OVER (PARTITION BY donation_id, fault) THEN 'DUPLICATE_KEY'
            ELSE 'ACCEPTED'
        END AS verdict
    FROM checked_gifts
)
