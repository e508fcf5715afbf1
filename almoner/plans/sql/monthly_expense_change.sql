SELECT
    strftime(expense_date, '%Y-%m') AS month,
    sum(amount) AS monthly_total,
    count(*) AS expense_count,
    monthly_total - lag(monthly_total, 1, 0) OVER (ORDER BY month NULLS LAST) AS change
FROM expenses GROUP BY 1
