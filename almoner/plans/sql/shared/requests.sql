requests AS (
    SELECT DISTINCT
        * REPLACE (
            nullif(first_name, '') AS first_name,
            nullif(last_name, '') AS last_name,
            nullif(phone, '') AS phone,
            nullif(email, '') AS email,
            nullif(skills, '') AS skills,
            nullif(availability, '') AS availability,
            nullif(payment_method, '') AS payment_method,
            nullif(status, '') AS status,
            nullif(donation_comment, '') AS donation_comment,
            nullif(category, '') AS category,
            nullif(description, '') AS description,
            nullif(participation_status, '') AS participation_status
        ),
        coalesce(donor_id IN (SELECT donor_id FROM donor), false) AS has_donor,
        coalesce(project_id IN (SELECT project_id FROM projects), false) AS has_project,
        coalesce(staff_id IN (SELECT staff_id FROM staff), false) AS has_staff,
        coalesce(event_id IN (SELECT event_id FROM project_events), false) AS has_event,
        coalesce(volunteer_id IN (SELECT volunteer_id FROM volunteer), false) AS has_volunteer,
        coalesce(
            CASE entity
                WHEN 'donation' THEN
                    length(payment_method) > 30 OR length(status) > 20
                    OR length(donation_comment) > 300
                WHEN 'volunteer' THEN
                    greatest(length(first_name), length(last_name), length(availability)) > 50
                    OR length(phone) > 30 OR greatest(length(email), length(skills)) > 100
                WHEN 'expenses' THEN length(category) > 50 OR length(description) > 300
                WHEN 'event_volunteers' THEN
                    length(participation_status) > 30 OR abs(hours_volunteered) > 9999.99
            END,
            false
        ) AS too_large
    FROM form_requests
)
