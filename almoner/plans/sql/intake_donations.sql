WITH
-- include requests
,
-- include judged_gifts
SELECT
    seq,
    donation_id,
    donor_id,
    project_id,
    coalesce(donation_date, received_at) AS donation_date,
    amount,
    coalesce(status, if(amount >= 1000000, 'MAJOR', 'RECEIVED')) AS status,
    verdict,
    if(verdict = 'NOT_POSITIVE', -20001, NULL) AS error_code
FROM judged_gifts
