WITH
-- include requests
SELECT
    seq,
    volunteer_id,
    first_name,
    last_name,
    skills,
    coalesce(requests.registration_date, received_at) AS registration_date,
    requests.registration_date IS NULL AS date_defaulted,
    if(volunteer_id IS NULL OR first_name IS NULL OR last_name IS NULL, 'MISSING', 'ACCEPTED')
        AS verdict
FROM requests WHERE kind = 'INSERT' AND entity = 'volunteer'
