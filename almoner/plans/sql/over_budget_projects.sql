WITH
-- include project_money
SELECT
    project_id,
    name,
    budget,
    spend AS total_expenses,
    spend - budget AS deficit,
    count(*) OVER () AS over_budget_count
FROM project_money WHERE spend > budget
