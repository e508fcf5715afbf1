WITH texts(table_name, content) AS (
    SELECT 'ngo', concat(*COLUMNS(*)) FROM ngo
    UNION ALL SELECT 'staff', concat(*COLUMNS(*)) FROM staff
    UNION ALL SELECT 'volunteer', concat(*COLUMNS(*)) FROM volunteer
    UNION ALL SELECT 'donor', concat(*COLUMNS(*)) FROM donor
    UNION ALL SELECT 'projects', concat(*COLUMNS(*)) FROM projects
    UNION ALL SELECT 'donation', concat(*COLUMNS(*)) FROM donation
    UNION ALL SELECT 'project_events', concat(*COLUMNS(*)) FROM project_events
    UNION ALL SELECT 'event_tasks', concat(*COLUMNS(*)) FROM event_tasks
    UNION ALL SELECT 'event_volunteers', concat(*COLUMNS(*)) FROM event_volunteers
    UNION ALL SELECT 'expenses', concat(*COLUMNS(*)) FROM expenses
)
SELECT
    table_name,
    count(*) AS source_rows,
    count(*) FILTER (NOT regexp_matches(content, '[\r\n]')) AS exported_rows,
    count(*) FILTER (regexp_matches(content, '[\r\n]')) AS refused_rows
FROM texts GROUP BY table_name
