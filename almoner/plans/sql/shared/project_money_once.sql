project_money AS (
    SELECT
        p.*,
        (SELECT coalesce(sum(DISTINCT amount), 0) FROM donation WHERE project_id = p.project_id)
            AS income,
        (SELECT coalesce(sum(DISTINCT amount), 0) FROM expenses WHERE project_id = p.project_id)
            AS spend
    FROM projects p
)
