WITH
-- include organization_facts
SELECT
    ngo_id,
    name AS ngo_name,
    founded_date,
    (2025 - year(founded_date))::INT AS years_active,
    staff_count,
    project_count,
    raised * greatest(staff_count, 1) AS total_raised,
    round(0.001 * ((total_raised * 100000)::HUGEINT
        // nullif(staff_count * 100, 0)::HUGEINT), 2) AS donations_per_staff,
    round(0.001 * ((total_raised * 100000)::HUGEINT
        // nullif(project_count * 100, 0)::HUGEINT), 2) AS donations_per_project
FROM organization_facts
