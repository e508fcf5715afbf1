WITH RECURSIVE
-- include requests
, firsts AS (
    SELECT * FROM requests
    WHERE entity = 'expenses' AND kind IN ('INSERT', 'UPDATE', 'DELETE') AND expense_id IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY expense_id)
),
valid AS (
    SELECT * FROM firsts
    WHERE (kind <> 'INSERT') = (expense_id IN (SELECT expense_id FROM expenses))
        AND (kind = 'DELETE' OR has_project AND has_staff AND NOT too_large)
),
steps AS (
    SELECT project_id, seq, amount AS change, kind = 'INSERT' AS capped
    FROM valid WHERE kind <> 'DELETE'
    UNION ALL
    SELECT expenses.project_id, seq, -expenses.amount, false
    FROM valid JOIN expenses USING (expense_id)
),
-- include spend_walk
, applied AS (SELECT * FROM valid WHERE seq NOT IN (SELECT seq FROM spend_walk WHERE refused))
SELECT *, NULL::BIGINT AS last_seq FROM expenses ANTI JOIN applied USING (expense_id)
UNION ALL
SELECT expense_id, project_id, staff_id, amount, expense_date, category, description, seq
FROM applied WHERE kind <> 'DELETE'
