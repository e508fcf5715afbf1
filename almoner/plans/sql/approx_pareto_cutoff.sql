WITH totals AS (
    SELECT
        ngo_id,
        sum(amount) AS total,
        count(*) OVER (PARTITION BY ngo_id) AS donor_count,
        sum(total) OVER (PARTITION BY ngo_id) AS total_raised,
        sum(total) OVER (PARTITION BY ngo_id ORDER BY total DESC) AS from_top,
        count(*) OVER (PARTITION BY ngo_id ORDER BY total DESC) AS donors_from_top
    FROM donation JOIN projects USING (project_id)
    GROUP BY ngo_id, donor_id HAVING total > 0
)
SELECT
    ngo_id, donor_count, total_raised, max(total) AS cutoff, min(donors_from_top) AS top_donor_count
FROM totals WHERE 5 * from_top >= 4 * total_raised
GROUP BY ALL
