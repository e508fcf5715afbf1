SELECT
    ngo_id,
    row_number() OVER (PARTITION BY ngo_id ORDER BY salary DESC NULLS FIRST, staff_id) AS position,
    staff_id,
    first_name || ' ' || last_name AS staff_name,
    role,
    salary,
    count(staff_id) OVER (PARTITION BY ngo_id) AS staff_count,
    coalesce(sum(salary) OVER (PARTITION BY ngo_id), 0) AS total_payroll,
    round(0.001 * ((total_payroll * 100000)::HUGEINT
        // nullif(staff_count * 100, 0)::HUGEINT), 2) AS avg_salary
FROM ngo LEFT JOIN staff USING (ngo_id)
