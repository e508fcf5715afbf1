SELECT
    ngo_id,
    any_value(ngo.name) AS ngo_name,
    count(*) AS total_donations,
    sum(amount) AS total_amount,
    round(0.001 * ((sum(amount) * 100000)::HUGEINT
        // nullif(count(amount) * 100, 0)::HUGEINT), 2) AS avg_donation
FROM donation JOIN projects USING (project_id) JOIN ngo USING (ngo_id)
GROUP BY ngo_id
ORDER BY sum(amount) DESC NULLS FIRST, ngo_id
LIMIT 5
