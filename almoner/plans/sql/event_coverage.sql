SELECT
    event_id,
    name AS event_name,
    event_date,
    location,
    count(ev_id) AS volunteers_assigned,
    coalesce(sum(hours_volunteered), 0) AS total_hours,
    count(*) FILTER (participation_status = 'PRESENT') AS attended,
    count(*) FILTER (participation_status = 'ABSENT') AS absent,
    round(0.001 * ((attended * 10000000)::HUGEINT
        // nullif(volunteers_assigned * 100, 0)::HUGEINT), 2) AS attendance_rate_pct
FROM project_events LEFT JOIN event_volunteers USING (event_id)
GROUP BY 1, 2, 3, 4
