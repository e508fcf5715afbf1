parsed AS MATERIALIZED (
    SELECT
        line_id,
        entity,
        row_key,
        list(id ORDER BY place) AS ids,
        list(field_text ORDER BY place) AS texts,
        CASE WHEN count(fault) > 0 THEN 'BAD_VALUE' WHEN bool_or(missing) THEN 'MISSING' END AS flaw
    FROM cells GROUP BY line_id, entity, row_key
),
sound AS (SELECT * FROM parsed WHERE flaw IS NULL),
ok_ngo AS (FROM sound WHERE entity = 'ngo'),
ok_volunteer AS (FROM sound WHERE entity = 'volunteer'),
ok_donor AS (FROM sound WHERE entity = 'donor'),
ok_staff AS (FROM sound WHERE entity = 'staff' AND ids[2] IN (SELECT row_key FROM ok_ngo)),
ok_projects AS (
    FROM sound WHERE entity = 'projects'
        AND ids[2] IN (SELECT row_key FROM ok_ngo) AND ids[3] IN (SELECT row_key FROM ok_staff)
),
ok_events AS (
    FROM sound WHERE entity = 'project_events' AND ids[2] IN (SELECT row_key FROM ok_projects)
),
with_parents AS MATERIALIZED (
    FROM ok_ngo UNION ALL FROM ok_volunteer UNION ALL FROM ok_donor UNION ALL FROM ok_staff
    UNION ALL FROM ok_projects UNION ALL FROM ok_events
    UNION ALL FROM sound WHERE entity = 'donation'
        AND ids[2] IN (SELECT row_key FROM ok_donor) AND ids[3] IN (SELECT row_key FROM ok_projects)
    UNION ALL FROM sound WHERE entity = 'expenses'
        AND ids[2] IN (SELECT row_key FROM ok_projects) AND ids[3] IN (SELECT row_key FROM ok_staff)
    UNION ALL FROM sound WHERE entity = 'event_tasks' AND ids[2] IN (SELECT row_key FROM ok_events)
    UNION ALL FROM sound WHERE entity = 'event_volunteers'
        AND ids[2] IN (SELECT row_key FROM ok_events)
        AND ids[3] IN (SELECT row_key FROM ok_volunteer)
),
loaded AS MATERIALIZED (
    SELECT * FROM with_parents QUALIFY line_id = min(line_id) OVER (PARTITION BY entity, row_key)
)
