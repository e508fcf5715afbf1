asked_projects AS (
    SELECT project_id FROM projects
    UNION SELECT project_id FROM form_requests WHERE project_id IS NOT NULL
),
asked_volunteers AS (
    SELECT volunteer_id FROM volunteer
    UNION SELECT volunteer_id FROM form_requests WHERE volunteer_id IS NOT NULL
),
asked_organizations AS (
    SELECT ngo_id FROM ngo UNION SELECT ngo_id FROM form_requests WHERE ngo_id IS NOT NULL
)
