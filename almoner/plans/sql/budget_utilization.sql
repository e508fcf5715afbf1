WITH
-- include asked_ids
,
-- include project_money
SELECT
    project_id,
    (SELECT coalesce(sum(amount), 0) FROM donation WHERE project_id = asked.project_id)
        AS total_donations,
    coalesce(round(0.001 * ((spend * 10000000)::HUGEINT
        // nullif(budget * 100, 0)::HUGEINT), 2), 0) AS utilization_pct
FROM asked_projects asked LEFT JOIN project_money USING (project_id)
