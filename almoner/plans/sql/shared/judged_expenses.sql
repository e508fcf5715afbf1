checked_expenses AS (
    SELECT
        *,
        CASE
            WHEN NOT has_project THEN 'NO_PROJECT'
            WHEN expense_id IS NULL OR staff_id IS NULL THEN 'MISSING'
            WHEN too_large THEN 'TOO_LARGE'
            WHEN NOT has_staff THEN 'NO_PARENT'
        END AS row_fault
    FROM requests WHERE kind = 'INSERT' AND entity = 'expenses'
),
keyed_expenses AS (
    SELECT
        *,
        CASE
            WHEN row_fault IS NOT NULL THEN row_fault
            WHEN expense_id IN (SELECT expense_id FROM expenses)
                OR seq > min(seq) OVER (PARTITION BY expense_id, row_fault) THEN 'DUPLICATE_KEY'
        END AS fault
    FROM checked_expenses
),
steps AS (
    SELECT project_id, seq, if(fault IS NULL, amount, NULL) AS change, true AS capped
    FROM keyed_expenses
),
-- include spend_walk
, judged_expenses AS (
    SELECT
        k.*,
        coalesce(fault, if(refused, 'OVER_BUDGET', 'ACCEPTED')) AS verdict,
        spend AS spend_after
    FROM keyed_expenses k LEFT JOIN spend_walk USING (seq)
)
