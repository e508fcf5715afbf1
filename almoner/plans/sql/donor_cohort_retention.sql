WITH cohorts AS (
    SELECT
        donor_id,
        min(year(donation_date))::INT AS cohort_year,
        count(*) OVER (PARTITION BY cohort_year) AS cohort_size
    FROM donation GROUP BY donor_id
)
SELECT
    cohort_year,
    year(donation_date)::INT AS gift_year,
    cohort_size,
    count(DISTINCT donor_id) AS active_donors,
    coalesce(sum(amount), 0) AS total_amount,
    round(0.001 * ((active_donors * 10000000)::HUGEINT
        // nullif(cohort_size * 100, 0)::HUGEINT), 2) AS retention_pct
FROM donation JOIN cohorts USING (donor_id)
WHERE donation_date IS NOT NULL
GROUP BY 1, 2, 3
