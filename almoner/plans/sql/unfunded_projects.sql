SELECT
    project_id,
    projects.name,
    start_date,
    end_date,
    budget,
    ngo.name AS ngo_name,
    concat(first_name, ' ', last_name) AS manager
FROM projects JOIN ngo USING (ngo_id) JOIN staff USING (staff_id)
ANTI JOIN donation USING (project_id)
