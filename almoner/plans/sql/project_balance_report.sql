WITH
-- include asked_ids
,
-- include project_money
SELECT
    project_id,
    income IS NOT NULL AS found,
    name,
    income - spend AS balance,
    ['NEGATIVE BALANCE', 'BREAK-EVEN', 'PROFITABLE'][2 + sign(income - spend)] AS status
FROM asked_projects LEFT JOIN project_money USING (project_id)
