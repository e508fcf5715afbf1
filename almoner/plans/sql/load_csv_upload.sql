WITH
-- include upload_cells
,
-- include loaded_lines
SELECT
    line_id,
    entity,
    row_key,
    CASE
        WHEN NOT well_formed THEN 'MALFORMED'
        WHEN flaw IS NOT NULL THEN flaw
        WHEN line_id NOT IN (SELECT line_id FROM with_parents) THEN 'NO_PARENT'
        WHEN line_id NOT IN (SELECT line_id FROM loaded) THEN 'DUPLICATE_KEY'
        ELSE 'LOADED'
    END AS verdict
FROM data_lines LEFT JOIN parsed USING (line_id, entity)
