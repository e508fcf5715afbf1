SELECT
    row_number() OVER (ORDER BY name, expense_date, expense_id) AS position,
    expense_id,
    project_id,
    name AS project_name,
    expenses.staff_id,
    first_name || ' ' || last_name AS approved_by,
    expenses.* EXCLUDE (expense_id, project_id, staff_id)
FROM expenses JOIN projects USING (project_id) LEFT JOIN staff ON staff.staff_id = expenses.staff_id
WHERE category = 'Supplies'
    AND expense_date::DATE BETWEEN DATE '2022-07-01' AND DATE '2024-06-30'
    AND name ILIKE '%er%'
