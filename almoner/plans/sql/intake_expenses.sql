WITH RECURSIVE
-- include requests
,
-- include judged_expenses
SELECT
    seq,
    expense_id,
    project_id,
    amount,
    verdict,
    CASE verdict WHEN 'OVER_BUDGET' THEN -20002 WHEN 'NO_PROJECT' THEN -20003 END AS error_code,
    spend_after
FROM judged_expenses
