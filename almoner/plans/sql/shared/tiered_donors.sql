-- include donor_totals
, tiered AS (
    SELECT
        row_number() OVER (ORDER BY total DESC NULLS FIRST, donor_id) AS position,
        donor_id,
        name,
        total AS total_amount,
        ['BRONZE', 'SILVER', 'GOLD', 'PLATINUM'][
            1 + len(list_filter([500000, 1000000, 5000000], lambda lowest: total >= lowest))
        ] AS category
    FROM donor_totals
)
