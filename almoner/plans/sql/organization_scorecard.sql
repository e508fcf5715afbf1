WITH
-- include organization_facts
, own_events AS (SELECT event_id, ngo_id FROM project_events JOIN projects USING (project_id)),
tasks AS (
    SELECT ngo_id, count(*) AS all_tasks, count(*) FILTER (status = 'COMPLETED') AS done
    FROM event_tasks JOIN own_events USING (event_id) GROUP BY ngo_id
),
turnout AS (
    SELECT
        ngo_id,
        count(*) AS expected,
        count(*) FILTER (participation_status = 'PRESENT') AS came,
        sum(hours_volunteered) AS worked
    FROM event_volunteers JOIN own_events USING (event_id) GROUP BY ngo_id
)
SELECT
    ngo_id,
    name AS ngo_name,
    staff_count,
    (SELECT coalesce(sum(salary), 0) FROM staff WHERE ngo_id = own.ngo_id) AS total_payroll,
    project_count,
    raised AS total_raised,
    (
        SELECT coalesce(sum(amount), 0)
        FROM expenses JOIN projects USING (project_id) WHERE ngo_id = own.ngo_id
    ) AS total_spent,
    (SELECT count(*) FROM own_events WHERE ngo_id = own.ngo_id) AS event_count,
    volunteer_count,
    coalesce(worked, 0) AS total_hours,
    round(0.001 * ((done * 10000000)::HUGEINT
        // nullif(all_tasks * 100, 0)::HUGEINT), 2) AS task_completion_pct,
    round(0.001 * ((came * 10000000)::HUGEINT
        // nullif(expected * 100, 0)::HUGEINT), 2) AS attendance_pct
FROM organization_facts own LEFT JOIN tasks USING (ngo_id) LEFT JOIN turnout USING (ngo_id)
