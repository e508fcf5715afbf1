WITH movements AS (
    SELECT project_id, strftime(donation_date, '%Y-%m') AS month, amount AS gift FROM donation
    UNION ALL BY NAME
    SELECT project_id, strftime(expense_date, '%Y-%m') AS month, amount AS cost FROM expenses
),
running AS (
    SELECT
        *,
        coalesce(sum(gift) OVER so_far, 0) AS all_gifts,
        coalesce(sum(cost) OVER so_far, 0) AS all_costs
    FROM movements JOIN projects USING (project_id)
    WINDOW so_far AS (PARTITION BY project_id ORDER BY month NULLS LAST)
)
SELECT
    project_id,
    month,
    coalesce(sum(gift), 0) AS income,
    coalesce(sum(cost), 0) AS spend,
    all_gifts - all_costs AS running_balance,
    coalesce(round(0.001 * ((all_costs * 10000000)::HUGEINT
        // nullif(budget * 100, 0)::HUGEINT), 2), 0) AS utilization_pct
FROM running GROUP BY project_id, month, all_gifts, all_costs, budget
