WITH cohorts AS (
    SELECT
        volunteer_id,
        year(registration_date)::INT AS cohort_year,
        count(*) OVER (PARTITION BY cohort_year) AS cohort_size
    FROM volunteer
)
SELECT
    cohort_year,
    year(event_date)::INT AS activity_year,
    cohort_size,
    count(DISTINCT volunteer_id) AS active_volunteers,
    coalesce(sum(hours_volunteered), 0) AS total_hours,
    round(0.001 * ((active_volunteers * 10000000)::HUGEINT
        // nullif(cohort_size * 100, 0)::HUGEINT), 2) AS active_pct
FROM event_volunteers JOIN cohorts USING (volunteer_id) JOIN project_events USING (event_id)
WHERE participation_status = 'PRESENT' AND event_date IS NOT NULL
GROUP BY 1, 2, 3
