WITH
-- include requests
SELECT
    seq,
    donation_id,
    donor_id,
    project_id,
    coalesce(donation_date, received_at) AS donation_date,
    amount,
    coalesce(status, if(amount >= 1000000, 'MAJOR', 'RECEIVED')) AS status,
    if(amount <= 0, 'NOT_POSITIVE', if(has_donor AND has_project, 'ACCEPTED', 'NO_PARENT'))
        AS verdict,
    if(amount <= 0, -20001, NULL) AS error_code
FROM requests WHERE kind = 'INSERT' AND entity = 'donation'
