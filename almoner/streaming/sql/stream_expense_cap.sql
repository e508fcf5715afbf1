WITH RECURSIVE
-- include requests
, steps AS (
    SELECT seq, expense_id, project_id, amount AS change, true AS capped
    FROM requests WHERE kind = 'INSERT' AND entity = 'expenses'
),
-- include spend_walk
SELECT
    seq,
    expense_id,
    steps.project_id,
    change AS amount,
    CASE refused WHEN true THEN 'OVER_BUDGET' WHEN false THEN 'ACCEPTED' ELSE 'NO_PROJECT' END
        AS verdict,
    CASE verdict WHEN 'OVER_BUDGET' THEN -20002 WHEN 'NO_PROJECT' THEN -20003 END AS error_code,
    spend AS spend_after
FROM steps LEFT JOIN spend_walk USING (seq)
