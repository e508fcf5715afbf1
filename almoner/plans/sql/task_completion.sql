SELECT
    event_id,
    name AS event_name,
    event_date,
    count(*) AS total_tasks,
    count(*) FILTER (status = 'COMPLETED') AS completed,
    count(*) FILTER (status = 'IN PROGRESS') AS in_progress,
    count(*) FILTER (status = 'PENDING') AS pending,
    round(0.001 * ((completed * 10000000)::HUGEINT
        // nullif(total_tasks * 100, 0)::HUGEINT), 2) AS completion_rate_pct
FROM event_tasks JOIN project_events USING (event_id)
GROUP BY 1, 2, 3
