SELECT
    project_id,
    any_value(projects.name) AS project_name,
    skills,
    count(DISTINCT volunteer_id) AS volunteers_with_skill,
    sum(hours_volunteered) AS total_skill_hours,
    ntile(4) OVER (
        PARTITION BY project_id ORDER BY total_skill_hours DESC NULLS FIRST, skills NULLS LAST
    )::INT AS skill_quartile
FROM event_volunteers
JOIN volunteer USING (volunteer_id)
JOIN project_events USING (event_id)
JOIN projects USING (project_id)
GROUP BY project_id, skills
