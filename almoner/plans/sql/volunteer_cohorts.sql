WITH people AS (
    SELECT strftime(registration_date, '%Y') AS cohort_year, count(*) OVER () AS everyone
    FROM volunteer
)
SELECT DISTINCT
    cohort_year,
    count(*) OVER (PARTITION BY cohort_year) AS volunteers_registered,
    count(*) OVER (ORDER BY cohort_year NULLS LAST) AS cumulative_volunteers,
    round(0.001 * ((volunteers_registered * 10000000)::HUGEINT
        // nullif(everyone * 100, 0)::HUGEINT), 2) AS pct_of_total
FROM people
