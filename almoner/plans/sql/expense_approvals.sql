WITH running AS (
    SELECT
        *,
        sum(amount) OVER (PARTITION BY project_id ORDER BY expense_date NULLS LAST, expense_id)
            AS spent
    FROM expenses
)
SELECT
    e.staff_id,
    s.first_name || ' ' || s.last_name AS staff_name,
    s.ngo_id,
    count(*) AS expense_count,
    coalesce(sum(amount), 0) AS total_approved,
    count(*) FILTER (p.staff_id = e.staff_id) AS own_project_count,
    count(*) FILTER (p.ngo_id <> s.ngo_id) AS outside_count,
    count(amount) FILTER (2 * spent > 3 * budget) AS over_cap_count,
    coalesce(sum(amount) FILTER (2 * spent > 3 * budget), 0) AS over_cap_amount
FROM running e
LEFT JOIN projects p ON p.project_id = e.project_id
LEFT JOIN staff s ON s.staff_id = e.staff_id
GROUP BY 1, 2, 3
