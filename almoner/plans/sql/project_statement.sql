WITH
-- include asked_ids
,
-- include project_money
SELECT
    project_id,
    income IS NOT NULL AS found,
    name,
    budget,
    income AS total_donated,
    spend AS total_expenses,
    income - spend AS net_balance,
    ['DEFICIT', 'BREAK-EVEN', 'PROFITABLE'][2 + sign(income - spend)] AS status
FROM asked_projects LEFT JOIN project_money USING (project_id)
