WITH
-- include declared_columns
,
split AS (
    SELECT
        *,
        [split_part(c, ' ', 1) FOR c IN columns] AS expected,
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS raw,
        CASE WHEN array_to_string(raw, ',') = line_text THEN [
            translate(
                if(f LIKE '"%', replace(f[2:-2], '""', '"'), f),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                'abcdefghijklmnopqrstuvwxyz'
            ) FOR f IN raw
        ] END AS names
    FROM upload_lines LEFT JOIN declared USING (entity)
),
files AS (
    SELECT
        file_name,
        entity,
        expected,
        first(names ORDER BY line_id) FILTER (line_no = 1) AS header,
        count(*) FILTER (line_no > 1) AS line_count,
        count(*) FILTER (line_no > 1 AND len(names) IS DISTINCT FROM len(expected)) AS malformed,
        count(*) FILTER (line_no > 1 AND names = expected) AS repeated
    FROM split GROUP BY 1, 2, 3
)
SELECT
    file_name,
    entity,
    CASE
        WHEN expected IS NULL THEN 'UNKNOWN_TABLE'
        WHEN NOT regexp_full_match(file_name, regexp_escape(entity) || '(_[0-9]+)?[.]csv')
            THEN 'WRONG_NAME'
        WHEN header IS NULL OR NOT list_has_any(header, expected) THEN 'NO_HEADER'
        WHEN list_sort(header) <> list_sort(expected) THEN 'WRONG_COLUMNS'
        WHEN header <> expected THEN 'WRONG_ORDER'
        ELSE 'OK'
    END AS verdict,
    line_count,
    if(expected IS NULL, NULL, malformed) AS malformed_lines,
    if(expected IS NULL, NULL, repeated) AS repeated_headers
FROM files
