SELECT
    volunteer_id,
    concat(first_name, ' ', last_name) AS volunteer_name,
    skills,
    availability,
    count(DISTINCT event_id) AS events_participated,
    coalesce(sum(hours_volunteered), 0) AS total_hours,
    count(*) FILTER (participation_status = 'PRESENT') AS times_present,
    round(0.3 * events_participated + 0.5 * total_hours + 0.2 * times_present, 2)
        AS engagement_score
FROM event_volunteers JOIN volunteer USING (volunteer_id)
GROUP BY 1, 2, 3, 4
ORDER BY engagement_score DESC, volunteer_id
LIMIT 20
