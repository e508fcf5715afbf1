WITH
-- include upload_cells
SELECT
    line_id,
    entity,
    if(missing, 'NULL_KEY', 'REPEATED_KEY') AS rule,
    row_key,
    nullif(count(row_key) OVER (PARTITION BY entity, row_key), 0) AS occurrences
FROM cells WHERE place = 1
QUALIFY missing OR occurrences > 1
