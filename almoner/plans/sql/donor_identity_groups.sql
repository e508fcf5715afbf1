WITH RECURSIVE contacts AS MATERIALIZED (
    SELECT donor_id, lower(trim(email, ' ')) AS contact FROM donor WHERE contains(email, '@')
    UNION ALL
    SELECT donor_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM donor WHERE length(digits) >= 7
),
hubs AS (SELECT donor_id, min(donor_id) OVER (PARTITION BY contact) AS hub FROM contacts),
links AS MATERIALIZED (
    SELECT donor_id AS a, hub AS b FROM hubs UNION SELECT hub, donor_id FROM hubs
),
reached AS (
    SELECT donor_id, donor_id AS origin FROM donor
    UNION
    SELECT b, origin FROM reached JOIN links ON a = donor_id WHERE origin < b
),
members AS (
    SELECT
        donor_id,
        min(origin) AS group_id,
        (SELECT count(*) FROM donation WHERE donation.donor_id = reached.donor_id) AS gifts
    FROM reached GROUP BY donor_id
)
SELECT
    donor_id,
    group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size,
    (sum(gifts) OVER (PARTITION BY group_id))::BIGINT AS group_gifts,
    CASE
        WHEN group_gifts > 5 THEN 'LOYAL'
        WHEN group_gifts > 1 THEN 'REGULAR'
        WHEN group_gifts = 1 THEN 'ONE-TIME'
    END AS group_category
FROM members
