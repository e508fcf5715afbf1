WITH
-- include donor_totals
SELECT
    if(gifts > 5, 'LOYAL', if(gifts > 1, 'REGULAR', 'ONE-TIME')) AS donor_category,
    count(*) AS donor_count,
    sum(total) AS total_contributed,
    round(0.001 * ((sum(total) * 100000)::HUGEINT
        // nullif(count(total) * 100, 0)::HUGEINT), 2) AS avg_contribution
FROM donor_totals GROUP BY 1
