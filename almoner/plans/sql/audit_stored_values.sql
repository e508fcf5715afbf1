WITH
-- include declared_columns
, stored(entity, texts) AS (
    SELECT 'ngo', list_value(*COLUMNS(*))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ngo)
    UNION ALL SELECT 'staff', list_value(*COLUMNS(*))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM staff)
    UNION ALL SELECT 'volunteer', list_value(*COLUMNS(*))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM volunteer)
    UNION ALL SELECT 'donor', list_value(*COLUMNS(*))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM donor)
    UNION ALL SELECT 'projects', list_value(*COLUMNS(*))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM projects)
    UNION ALL SELECT 'donation', list_value(*COLUMNS(*))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM donation)
    UNION ALL SELECT 'project_events', list_value(*COLUMNS(*))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM project_events)
    UNION ALL SELECT 'event_tasks', list_value(*COLUMNS(*))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM event_tasks)
    UNION ALL SELECT 'event_volunteers', list_value(*COLUMNS(*))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM event_volunteers)
    UNION ALL SELECT 'expenses', list_value(*COLUMNS(*))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM expenses)
),
specs AS (
    SELECT
        entity, generate_subscripts(columns, 1) AS place, string_split(unnest(columns), ' ') AS spec
    FROM declared
)
SELECT
    entity AS table_name,
    spec[1] AS column_name,
    count(texts) AS row_count,
    row_count - count(nullif(texts[place], '')) AS empty_rows,
    if(spec[2] IN ('id', 'text!'), empty_rows, 0) AS missing_rows,
    count(*) FILTER (spec[2] LIKE 'text%' AND length(texts[place]) > try_cast(spec[3] AS INT))
        AS too_large_rows,
    if(place = 1, count(texts[1]) - count(DISTINCT texts[1]), 0) AS repeated_rows
FROM specs LEFT JOIN stored USING (entity)
GROUP BY entity, place, spec
