WITH
-- include upload_cells
SELECT line_id, entity, column_name, size AS parent_entity, row_key, id AS missing_id
FROM cells child
WHERE place > 1 AND id IS NOT NULL
    AND NOT EXISTS (FROM cells WHERE entity = child.size AND row_key = child.id)
