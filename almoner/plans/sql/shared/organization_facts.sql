organization_facts AS (
    SELECT
        o.*,
        (SELECT count(*) FROM staff WHERE ngo_id = o.ngo_id) AS staff_count,
        (SELECT count(*) FROM projects WHERE ngo_id = o.ngo_id) AS project_count,
        (
            SELECT coalesce(sum(amount), 0)
            FROM donation JOIN projects USING (project_id)
            WHERE ngo_id = o.ngo_id
        ) AS raised,
        (
            SELECT count(DISTINCT volunteer_id)
            FROM event_volunteers
            JOIN project_events USING (event_id)
            JOIN projects USING (project_id)
            WHERE ngo_id = o.ngo_id
        ) AS volunteer_count
    FROM ngo o
)
