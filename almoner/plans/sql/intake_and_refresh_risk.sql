WITH RECURSIVE
-- include requests
,
-- include judged_gifts
,
-- include judged_expenses
, entries AS (
    SELECT project_id, amount, true AS is_gift, false AS is_new FROM donation
    UNION ALL SELECT project_id, amount, false, false FROM expenses
    UNION ALL SELECT project_id, amount, true, true FROM judged_gifts WHERE verdict = 'ACCEPTED'
    UNION ALL SELECT project_id, amount, false, true FROM judged_expenses WHERE verdict = 'ACCEPTED'
),
project_money AS (
    SELECT
        project_id,
        name,
        coalesce(sum(amount) FILTER (is_gift AND (name = 'after' OR NOT is_new)), 0) AS income,
        coalesce(sum(amount) FILTER (NOT is_gift AND (name = 'after' OR NOT is_new)), 0) AS spend
    FROM (SELECT *, unnest(['before', 'after']) AS name FROM entries)
    GROUP BY project_id, name
),
-- include graded_projects
, arrivals AS (
    SELECT project_id, count(*) FILTER (is_gift) AS gifts, count(*) FILTER (NOT is_gift) AS costs
    FROM entries WHERE is_new GROUP BY project_id
)
SELECT
    project_id,
    gifts AS new_gifts,
    costs AS new_expenses,
    later.total_donations,
    later.total_expenses,
    earlier.risk_level AS risk_before,
    later.risk_level AS risk_after
FROM arrivals
JOIN graded_strictly earlier USING (project_id)
JOIN graded_strictly later USING (project_id)
WHERE earlier.name = 'before' AND later.name = 'after'
