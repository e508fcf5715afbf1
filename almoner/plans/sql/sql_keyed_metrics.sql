WITH
-- include asked_ids
,
-- include project_money
,
-- include volunteer_levels
,
-- include organization_facts
SELECT
    'project_donations' AS metric,
    project_id AS id,
    coalesce(sum(amount), 0) AS number_value,
    NULL::VARCHAR AS text_value
FROM asked_projects LEFT JOIN donation USING (project_id) GROUP BY project_id
UNION ALL
SELECT
    'budget_utilization',
    project_id,
    coalesce(round(0.001 * ((spend * 10000000)::HUGEINT
        // nullif(budget * 100, 0)::HUGEINT), 2), 0),
    NULL
FROM asked_projects LEFT JOIN project_money USING (project_id)
UNION ALL
SELECT 'project_balance', project_id, income - spend, NULL
FROM asked_projects LEFT JOIN project_money USING (project_id)
UNION ALL
SELECT 'volunteer_hours', volunteer_id, coalesce(sum(hours_volunteered), 0), NULL
FROM asked_volunteers LEFT JOIN event_volunteers USING (volunteer_id) GROUP BY volunteer_id
UNION ALL
SELECT 'volunteer_status', volunteer_id, NULL, coalesce(level, 'NOT FOUND')
FROM asked_volunteers LEFT JOIN levelled USING (volunteer_id)
UNION ALL
SELECT 'ngo_total_raised', ngo_id, raised, NULL
FROM asked_organizations LEFT JOIN organization_facts USING (ngo_id)
UNION ALL
SELECT 'ngo_volunteer_count', ngo_id, count(DISTINCT volunteer_id), NULL
FROM asked_organizations
LEFT JOIN projects USING (ngo_id)
LEFT JOIN project_events USING (project_id)
LEFT JOIN event_volunteers USING (event_id)
GROUP BY ngo_id
