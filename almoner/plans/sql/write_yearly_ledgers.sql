WITH entries AS (
    SELECT 'donation' AS ledger, donation_date AS booked, amount FROM donation
    UNION ALL SELECT 'expenses', expense_date, amount FROM expenses
)
SELECT
    ledger,
    year(booked)::INT AS ledger_year,
    count(*) AS row_count,
    sum(amount) AS total_amount,
    min(booked) AS first_at,
    max(booked) AS last_at
FROM entries GROUP BY 1, 2
