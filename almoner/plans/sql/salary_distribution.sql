WITH means AS (
    SELECT
        ngo_id,
        round(0.001 * ((sum(salary) * 100000)::HUGEINT
            // nullif(count(salary) * 100, 0)::HUGEINT), 2) AS mean
    FROM staff GROUP BY ngo_id
)
SELECT
    staff_id,
    name AS ngo_name,
    role,
    concat(first_name, ' ', last_name) AS staff_name,
    salary,
    mean AS avg_salary_in_ngo,
    salary - mean AS diff_from_avg,
    percent_rank() OVER (PARTITION BY ngo_id ORDER BY salary NULLS LAST) AS salary_percentile
FROM staff JOIN ngo USING (ngo_id) JOIN means USING (ngo_id)
