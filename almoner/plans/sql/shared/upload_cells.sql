-- include declared_columns
, data_lines AS (
    SELECT
        *,
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS raw,
        len(raw) = len(columns) AND array_to_string(raw, ',') = line_text AS well_formed
    FROM upload_lines JOIN declared USING (entity)
    WHERE line_no > 1
),
raw_cells AS (
    SELECT
        line_id,
        entity,
        generate_subscripts(raw, 1) AS place,
        unnest(raw) AS quoted,
        string_split(unnest(columns), ' ') AS spec
    FROM data_lines WHERE well_formed
),
text_cells AS (
    SELECT
        line_id, entity, place, spec[1] AS column_name, spec[2] AS kind, spec[3] AS size,
        nullif(if(quoted LIKE '"%', replace(quoted[2:-2], '""', '"'), quoted), '') AS field_text
    FROM raw_cells
),
typed_cells AS (
    SELECT
        *,
        CASE
            WHEN field_text IS NULL THEN NULL
            WHEN kind = 'id' AND NOT field_text SIMILAR TO '-?[0-9]{1,18}' THEN 'UNPARSABLE'
            WHEN kind = 'decimal' AND NOT field_text SIMILAR TO '-?[0-9]+([.][0-9]+)?'
                THEN 'UNPARSABLE'
            WHEN kind = 'decimal' AND coalesce(
                length(abs(try_cast(field_text AS DECIMAL(38, 2)))::VARCHAR) - 1
                    > try_cast(size AS INT),
                true
            ) THEN 'TOO_LARGE'
            WHEN kind = 'time' AND NOT coalesce(
                field_text SIMILAR TO
                    '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3])(:[0-5][0-9]){2})?'
                    AND year(try_cast(field_text AS TIMESTAMP)) >= 1,
                false
            ) THEN 'UNPARSABLE'
            WHEN kind LIKE 'text%' AND length(field_text) > try_cast(size AS INT) THEN 'TOO_LONG'
        END AS fault,
        if(kind = 'id' AND fault IS NULL, try_cast(field_text AS BIGINT), NULL) AS id,
        kind IN ('id', 'text!') AND field_text IS NULL AS missing
    FROM text_cells
),
cells AS MATERIALIZED (
    SELECT *, max(id) FILTER (place = 1) OVER (PARTITION BY line_id) AS row_key FROM typed_cells
)
