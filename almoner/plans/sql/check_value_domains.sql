WITH
-- include upload_cells
SELECT line_id, entity, column_name, fault AS rule, row_key, field_text
FROM cells WHERE fault IS NOT NULL
