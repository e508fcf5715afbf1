WITH
-- include donor_totals
, placed AS (
    SELECT
        *,
        (SELECT sum(total) FROM donor_totals WHERE total >= own.total) AS running_total,
        (SELECT sum(total) FROM donor_totals) AS everything
    FROM donor_totals own
)
SELECT
    donor_id,
    name,
    donor_type,
    total AS total_donated,
    running_total,
    round(0.001 * ((running_total * 10000000)::HUGEINT
        // nullif(everything * 100, 0)::HUGEINT), 2) AS cumulative_pct,
    if(cumulative_pct <= 80, 'TOP 80%', 'LONG TAIL') AS pareto_segment
FROM placed
