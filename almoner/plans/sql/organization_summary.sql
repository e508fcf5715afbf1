WITH
-- include asked_ids
,
-- include organization_facts
SELECT ngo_id, raised IS NOT NULL AS found, name, raised AS total_raised, volunteer_count
FROM asked_organizations LEFT JOIN organization_facts USING (ngo_id)
