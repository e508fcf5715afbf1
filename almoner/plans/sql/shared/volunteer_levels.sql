volunteer_levels AS (
    SELECT
        volunteer_id,
        concat(first_name, ' ', last_name) AS full_name,
        skills,
        (
            SELECT coalesce(sum(hours_volunteered), 0)
            FROM event_volunteers WHERE volunteer_id = person.volunteer_id
        ) AS worked
    FROM volunteer person
),
levelled AS (
    SELECT
        *,
        ['BEGINNER', 'ACTIVE', 'EXPERIENCED', 'EXPERT']
            [1 + (worked >= 10)::INT + (worked >= 50)::INT + (worked >= 100)::INT] AS level
    FROM volunteer_levels
)
