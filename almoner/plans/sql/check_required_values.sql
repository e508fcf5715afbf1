WITH
-- include upload_cells
SELECT line_id, entity, column_name, row_key FROM cells WHERE place > 1 AND missing
