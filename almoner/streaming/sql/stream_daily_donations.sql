WITH
-- include requests
SELECT
    project_id,
    coalesce(donation_date, received_at)::DATE AS gift_day,
    count(*) AS gift_count,
    coalesce(sum(amount), 0) AS total_amount,
    count(*) FILTER (amount >= 1000000) AS major_count
FROM requests
WHERE kind = 'INSERT' AND entity = 'donation'
    AND coalesce(amount > 0, true) AND has_donor AND has_project
GROUP BY 1, 2
