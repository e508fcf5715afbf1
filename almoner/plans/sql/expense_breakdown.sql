WITH spending AS (SELECT *, sum(amount) OVER () AS everything FROM expenses)
SELECT
    category,
    count(*) AS expense_count,
    sum(amount) AS cat_total,
    round(0.001 * ((cat_total * 10000000)::HUGEINT
        // nullif(everything * 100, 0)::HUGEINT), 2) AS pct_of_total,
    round(0.001 * ((cat_total * 100000)::HUGEINT
        // nullif(count(amount) * 100, 0)::HUGEINT), 2) AS avg_expense_amount,
    max(amount) AS max_single_expense
FROM spending WHERE category IS NOT NULL
GROUP BY category, everything
