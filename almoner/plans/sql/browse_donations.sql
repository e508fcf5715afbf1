SELECT
    row_number() OVER (ORDER BY donation_date DESC NULLS FIRST, donation_id) AS position,
    donation_id,
    donor_id,
    donor.name AS donor_name,
    project_id,
    projects.name AS project_name,
    donation.* EXCLUDE (donation_id, donor_id, project_id)
FROM donation JOIN donor USING (donor_id) JOIN projects USING (project_id)
WHERE payment_method = 'Card' AND status = 'RECEIVED'
    AND donor.name ILIKE '%an%' AND projects.name ILIKE '%care%'
