WITH
-- include tiered_donors
SELECT
    donor_id,
    count(donation_id) AS gift_count,
    count(DISTINCT project_id) AS projects_supported,
    sum(amount) AS total_donated,
    min(donation_date) AS first_gift_at,
    max(donation_date) AS last_gift_at,
    CASE
        WHEN gift_count > 5 THEN 'LOYAL'
        WHEN gift_count > 1 THEN 'REGULAR'
        WHEN gift_count = 1 THEN 'ONE-TIME'
    END AS donor_category,
    (SELECT category FROM tiered WHERE tiered.donor_id = donor.donor_id) AS tier,
    (
        SELECT payment_method FROM donation own
        WHERE own.donor_id = donor.donor_id AND payment_method IS NOT NULL
        GROUP BY payment_method ORDER BY count(*) DESC, payment_method LIMIT 1
    ) AS favourite_method
FROM donor LEFT JOIN donation USING (donor_id)
GROUP BY donor.donor_id
