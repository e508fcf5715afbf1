WITH
-- include organization_facts
SELECT
    ngo_id,
    name AS ngo_name,
    project_count,
    raised AS total_raised,
    1 + (SELECT count(*) FROM organization_facts WHERE raised > own.raised) AS fundraising_rank
FROM organization_facts own
