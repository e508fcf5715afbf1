SELECT row_number() OVER (ORDER BY last_name, first_name, volunteer_id) AS position, *
FROM volunteer
WHERE concat(first_name, ' ', last_name) ILIKE '%el%'
    AND skills ILIKE '%aid%'
    AND availability ILIKE '%week%'
