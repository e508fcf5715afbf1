WITH
-- include upload_cells
,
-- include loaded_lines
, owners AS (SELECT row_key AS project, ids[2] AS ngo_id FROM loaded WHERE entity = 'projects'),
hosts AS (
    SELECT row_key AS event, ngo_id FROM loaded JOIN owners ON project = ids[2]
    WHERE entity = 'project_events'
),
owned AS (
    SELECT entity, texts, row_key AS ngo_id FROM loaded WHERE entity = 'ngo'
    UNION ALL SELECT entity, texts, ids[2] FROM loaded WHERE entity IN ('staff', 'projects')
    UNION ALL SELECT entity, texts, ngo_id FROM loaded JOIN owners ON project = ids[3]
        WHERE entity = 'donation'
    UNION ALL SELECT entity, texts, ngo_id FROM loaded JOIN owners ON project = ids[2]
        WHERE entity = 'expenses'
    UNION ALL SELECT entity, texts, ngo_id FROM loaded JOIN hosts ON event = ids[2]
        WHERE entity IN ('event_tasks', 'event_volunteers')
)
SELECT
    ngo_id,
    max(texts[2]) FILTER (entity = 'ngo') AS ngo_name,
    count(*) FILTER (entity = 'staff') AS staff_count,
    count(*) FILTER (entity = 'projects') AS project_count,
    coalesce(sum(if(entity = 'donation', texts[5], NULL)::DECIMAL(15, 2)), 0) AS total_raised,
    coalesce(sum(if(entity = 'expenses', texts[4], NULL)::DECIMAL(15, 2)), 0) AS total_spent,
    count(*) FILTER (entity = 'event_tasks') AS task_count,
    coalesce(sum(if(entity = 'event_volunteers', texts[5], NULL)::DECIMAL(6, 2)), 0) AS total_hours,
    max(if(entity = 'donation', texts[4], NULL)::TIMESTAMP) AS last_gift_at,
    rank() OVER (ORDER BY total_raised DESC) AS fundraising_rank
FROM owned GROUP BY ngo_id
