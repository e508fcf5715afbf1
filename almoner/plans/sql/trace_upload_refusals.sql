WITH RECURSIVE
-- include upload_cells
,
-- include loaded_lines
,
faults AS (
    SELECT
        *,
        CASE
            WHEN fault IS NOT NULL THEN 1
            WHEN missing THEN 2
            WHEN kind = 'id' AND place > 1 AND NOT EXISTS (
                FROM loaded WHERE loaded.entity = cells.size AND loaded.row_key = cells.id
            ) THEN 3
            WHEN place = 1 THEN 4
        END AS precedence
    FROM cells WHERE line_id NOT IN (SELECT line_id FROM loaded)
),
refused AS MATERIALIZED (
    SELECT
        line_id,
        entity,
        ['BAD_VALUE', 'MISSING', 'NO_PARENT', 'DUPLICATE_KEY'][precedence] AS verdict,
        column_name,
        (
            SELECT min(p.line_id) FROM parsed p
            WHERE precedence = 3 AND p.entity = faults.size AND p.row_key = faults.id
        ) AS cause
    FROM faults
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY precedence NULLS LAST, place) = 1
    UNION ALL
    SELECT line_id, entity, 'MALFORMED', NULL, NULL FROM data_lines WHERE NOT well_formed
),
traced(line_id, root_line_id) AS (
    SELECT line_id, line_id FROM refused WHERE cause IS NULL
    UNION ALL
    SELECT refused.line_id, root_line_id FROM refused JOIN traced ON cause = traced.line_id
)
SELECT
    own.line_id,
    own.entity,
    own.verdict,
    own.column_name,
    root_line_id,
    root.verdict AS root_verdict,
    root.column_name AS root_column,
    count(*) OVER (PARTITION BY root_line_id) AS lines_lost
FROM refused own
JOIN traced ON traced.line_id = own.line_id
JOIN refused root ON root.line_id = root_line_id
