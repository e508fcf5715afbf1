WITH
-- include requests
,
checked AS (
    SELECT
        seq,
        kind,
        entity,
        CASE entity
            WHEN 'volunteer' THEN volunteer_id
            WHEN 'donation' THEN donation_id
            WHEN 'expenses' THEN expense_id
            ELSE ev_id
        END AS row_key,
        unnest(CASE entity
            WHEN 'volunteer' THEN [
                ('volunteer_id', 'MISSING', volunteer_id IS NULL),
                ('first_name', 'MISSING', first_name IS NULL),
                ('last_name', 'MISSING', last_name IS NULL),
                ('first_name', 'TOO_LARGE', length(first_name) > 50),
                ('last_name', 'TOO_LARGE', length(last_name) > 50),
                ('phone', 'TOO_LARGE', length(phone) > 30),
                ('email', 'TOO_LARGE', length(email) > 100),
                ('skills', 'TOO_LARGE', length(skills) > 100),
                ('availability', 'TOO_LARGE', length(availability) > 50)
            ]
            WHEN 'donation' THEN [
                ('donation_id', 'MISSING', donation_id IS NULL),
                ('donor_id', if(donor_id IS NULL, 'MISSING', 'NO_PARENT'), NOT has_donor),
                ('project_id', if(project_id IS NULL, 'MISSING', 'NO_PARENT'), NOT has_project),
                ('amount', 'NOT_POSITIVE', amount <= 0),
                ('payment_method', 'TOO_LARGE', length(payment_method) > 30),
                ('status', 'TOO_LARGE', length(status) > 20),
                ('donation_comment', 'TOO_LARGE', length(donation_comment) > 300)
            ]
            WHEN 'expenses' THEN [
                ('expense_id', 'MISSING', expense_id IS NULL),
                ('project_id', if(project_id IS NULL, 'MISSING', 'NO_PARENT'), NOT has_project),
                ('staff_id', if(staff_id IS NULL, 'MISSING', 'NO_PARENT'), NOT has_staff),
                ('category', 'TOO_LARGE', length(category) > 50),
                ('description', 'TOO_LARGE', length(description) > 300)
            ]
            WHEN 'event_volunteers' THEN [
                ('ev_id', 'MISSING', ev_id IS NULL),
                ('event_id', if(event_id IS NULL, 'MISSING', 'NO_PARENT'), NOT has_event),
                ('volunteer_id', if(volunteer_id IS NULL, 'MISSING', 'NO_PARENT'),
                    NOT has_volunteer),
                ('participation_status', 'TOO_LARGE', length(participation_status) > 30),
                ('hours_volunteered', 'TOO_LARGE', abs(hours_volunteered) > 9999.99)
            ]
        END) AS test
    FROM requests WHERE kind IN ('INSERT', 'UPDATE')
)
SELECT seq, kind, entity, row_key, test[1] AS column_name, test[2] AS rule
FROM checked WHERE test[3]
