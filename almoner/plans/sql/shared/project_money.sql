project_money AS (
    SELECT
        p.*,
        (SELECT coalesce(sum(amount), 0) FROM donation WHERE project_id = p.project_id) AS income,
        (SELECT coalesce(sum(amount), 0) FROM expenses WHERE project_id = p.project_id) AS spend,
        (SELECT count(*) FROM donation WHERE project_id = p.project_id) AS gifts
    FROM projects p
)
