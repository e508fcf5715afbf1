WITH RECURSIVE
-- include requests
,
-- include merged_gifts
SELECT project_id, count(donation_id) AS gift_count, coalesce(sum(amount), 0) AS total_donations
FROM projects LEFT JOIN merged_gifts USING (project_id)
GROUP BY project_id
