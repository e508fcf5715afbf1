WITH links(child_table, column_name, parent_table, children, parents) AS (
    VALUES
        ('staff', 'ngo_id', 'ngo',
            ARRAY(SELECT ngo_id FROM staff), ARRAY(SELECT ngo_id FROM ngo)),
        ('projects', 'ngo_id', 'ngo',
            ARRAY(SELECT ngo_id FROM projects), ARRAY(SELECT ngo_id FROM ngo)),
        ('projects', 'staff_id', 'staff',
            ARRAY(SELECT staff_id FROM projects), ARRAY(SELECT staff_id FROM staff)),
        ('donation', 'donor_id', 'donor',
            ARRAY(SELECT donor_id FROM donation), ARRAY(SELECT donor_id FROM donor)),
        ('donation', 'project_id', 'projects',
            ARRAY(SELECT project_id FROM donation), ARRAY(SELECT project_id FROM projects)),
        ('project_events', 'project_id', 'projects',
            ARRAY(SELECT project_id FROM project_events), ARRAY(SELECT project_id FROM projects)),
        ('event_tasks', 'event_id', 'project_events',
            ARRAY(SELECT event_id FROM event_tasks), ARRAY(SELECT event_id FROM project_events)),
        ('event_volunteers', 'event_id', 'project_events',
            ARRAY(SELECT event_id FROM event_volunteers),
            ARRAY(SELECT event_id FROM project_events)),
        ('event_volunteers', 'volunteer_id', 'volunteer',
            ARRAY(SELECT volunteer_id FROM event_volunteers),
            ARRAY(SELECT volunteer_id FROM volunteer)),
        ('expenses', 'project_id', 'projects',
            ARRAY(SELECT project_id FROM expenses), ARRAY(SELECT project_id FROM projects)),
        ('expenses', 'staff_id', 'staff',
            ARRAY(SELECT staff_id FROM expenses), ARRAY(SELECT staff_id FROM staff))
),
families AS (
    SELECT child_table, column_name, id, count(*) AS size
    FROM (SELECT child_table, column_name, unnest(children) AS id FROM links)
    JOIN (SELECT child_table, column_name, unnest(parents) AS id FROM links)
        USING (child_table, column_name, id)
    GROUP BY ALL
),
matched AS (
    SELECT child_table, column_name, sum(size) AS placed, count(*) AS used, max(size) AS largest
    FROM families GROUP BY ALL
)
SELECT
    child_table,
    column_name,
    parent_table,
    len(children) AS child_rows,
    (len(children) - coalesce(placed, 0))::BIGINT AS orphan_rows,
    len(parents) - coalesce(used, 0) AS childless_parents,
    coalesce(largest, 0) AS max_children
FROM links LEFT JOIN matched USING (child_table, column_name)
