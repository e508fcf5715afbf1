WITH
-- include donor_totals
, largest AS (
    SELECT row_number() OVER (ORDER BY total DESC NULLS FIRST, donor_id) AS position, *
    FROM donor_totals QUALIFY position <= 10
)
SELECT
    position,
    donor_id,
    name,
    donor_type,
    total AS total_donated,
    (
        SELECT if(bool_or(total IS NULL), NULL, sum(total))
        FROM largest WHERE position <= own.position
    ) AS cumulative
FROM largest own
