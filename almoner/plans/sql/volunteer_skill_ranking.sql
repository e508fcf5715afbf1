WITH
-- include volunteer_levels
, with_totals AS (SELECT *, sum(worked) OVER (PARTITION BY skills) AS of_skill FROM levelled)
SELECT
    volunteer_id,
    full_name,
    skills,
    worked AS total_hours,
    rank() OVER (PARTITION BY skills ORDER BY worked DESC) AS rank_in_skill,
    round(0.001 * ((worked * 10000000)::HUGEINT
        // nullif(of_skill * 100, 0)::HUGEINT), 2) AS pct_of_skill_total
FROM with_totals
