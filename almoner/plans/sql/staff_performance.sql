WITH
-- include project_money
SELECT
    staff_id,
    concat(first_name, ' ', last_name) AS staff_name,
    role,
    ngo.name AS ngo_name,
    coalesce(sum(if(gifts = 0, 1, gifts)), 0)::BIGINT AS projects_managed,
    coalesce(sum(if(gifts = 0, 1, gifts) * budget), 0) AS total_budget_managed,
    coalesce(sum(income), 0) AS total_donations_raised,
    dense_rank() OVER (ORDER BY total_donations_raised DESC) AS fundraising_rank
FROM staff JOIN ngo USING (ngo_id) LEFT JOIN project_money USING (staff_id)
GROUP BY 1, 2, 3, 4
